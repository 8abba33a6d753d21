"""Prefix trie of chat conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. Conversations are ordered by their turns and
cut into shards of equal numbers of conversations, so one opening may be shared by any number
of them. Each shard numbers its distinct turns and puts its distinct conversations into a
ternary search tree, the middle one first and then the middles of both halves, which keeps
the tree balanced. A traversal without recursion then adds up members, leaves and savings.

A node whose conversations lie in several shards is completed by adding up what each shard
knows of it. Each shard sees the conversation before its first and the one after its last, so
that every child, leaf and first copy is counted by exactly one of them.

A shard holds the turn digests of its conversations, not their texts.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.order import EMPTY_SHA256, joined_sha256, sent_if_small, with_neighbours
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources.storage import materialize

SHARD_CONVERSATIONS = 512
#: Characters of a turn's digest.
DIGEST = 32
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, node string, parent string, shard long"
)


class TernaryTree:
    """Sequences of integers. Each entry has one integer, links to smaller and greater ones, and one to what follows it."""

    def __init__(self) -> None:
        self.item, self.smaller, self.greater, self.following = [-1], [0], [0], [0]

    def _new(self, item: int) -> int:
        for links, value in ((self.item, item), (self.smaller, 0), (self.greater, 0), (self.following, 0)):
            links.append(value)
        return len(self.item) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """The entries along the sequence, the root (0) first."""
        path = [0]
        for item in sequence:
            links, at = self.following, path[-1]
            while links[at] and self.item[links[at]] != item:
                at = links[at]
                links = self.smaller if item < self.item[at] else self.greater
            if not links[at]:
                new = self._new(item)
                links[at] = new
            path.append(links[at])
        return path

    def walk(self) -> list[tuple[int, int]]:
        """All entries with the one each follows, parents before children."""
        out, waiting = [(0, -1)], [(self.following[0], 0)]
        while waiting:
            entry, parent = waiting.pop()
            if entry:
                out.append((entry, parent))
                waiting += [(self.smaller[entry], parent), (self.greater[entry], parent), (self.following[entry], entry)]
        return out


def middles_first(n: int) -> list[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    out, ranges = [], [(0, n)]
    for a, b in ranges:
        if a < b:
            middle = (a + b) // 2
            out.append(middle)
            ranges += [(a, middle), (middle + 1, b)]
    return out


def _shared_turns(a: str | None, b: str | None) -> int:
    """How many first turns two conversations share; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = 0
    while n < min(len(a), len(b)) and a[n : n + DIGEST] == b[n : n + DIGEST]:
        n += DIGEST
    return n // DIGEST


def _node_key(prefix: str) -> str:
    return hashlib.sha256(prefix.encode()).hexdigest()


def shard_nodes(rows: pd.DataFrame, shard_size: int) -> pd.DataFrame:
    """The nodes of a shard; those shared with a neighbouring shard have a ``node`` key and only this shard's part of the sums."""
    rows = rows.sort_values("place", ignore_index=True)
    shard = int(rows["block"].iloc[0])
    own = rows["place"] // shard_size == shard
    if not own.any():
        return pd.DataFrame(columns=[part.split()[0] for part in NODES.split(", ")])
    before, after = rows["turns"][: own.idxmax()], rows["turns"][own[::-1].idxmax() + 1 :]
    before, after = (None if x.empty else x.iloc[0] for x in (before, after))
    rows = rows[own]

    texts, members, sizes = [], [], []
    for conv_id, turns, lengths in zip(rows["conv_id"].tolist(), rows["turns"], rows["sizes"]):
        if not texts or texts[-1] != turns:
            texts.append(turns)
            members.append([])
            sizes.append(lengths)
        members[-1].append(conv_id)
    split = [[turns[k : k + DIGEST] for k in range(0, len(turns), DIGEST)] for turns in texts]
    number = {turn: i for i, turn in enumerate(sorted({turn for turns in split for turn in turns}))}

    tree = TernaryTree()
    paths: list[list[int]] = [[]] * len(split)
    for k in middles_first(len(split)):
        paths[k] = tree.insert([number[turn] for turn in split[k]])

    n = len(tree.item)
    depth, size, count, leaves, children, saved = ([0] * n for _ in range(6))
    first: list[int | None] = [None] * n
    ends: list[list[int]] = [[]] * n
    for k, path in enumerate(paths):
        end = path[-1]
        ends[end], count[end], first[end] = members[k], len(members[k]), min(members[k])
        follower = texts[k + 1] if k + 1 < len(texts) else after
        leaves[end] = int(follower is None or not follower.startswith(texts[k]))
        for entry, length in zip(path[1:], sizes[k]):
            size[entry] = int(length)
    # nodes that began in an earlier shard, or go on in the next one
    begun = set(paths[0][: _shared_turns(before, texts[0]) + 1])
    shared = begun | set(paths[-1][: _shared_turns(texts[-1], after) + 1])

    order = tree.walk()
    for entry, parent in order[1:]:
        depth[entry] = depth[parent] + 1
    for entry, parent in reversed(order):
        saved[entry] += (count[entry] - (entry not in begun)) * size[entry]
        if parent >= 0:
            count[parent] += count[entry]
            leaves[parent] += leaves[entry]
            saved[parent] += saved[entry]
            children[parent] += entry not in begun
            first[parent] = first[entry] if first[parent] is None else min(first[parent], first[entry])

    keys = {}
    for path, turns in ((paths[0], texts[0]), (paths[-1], texts[-1])):
        keys.update({entry: _node_key(turns[: DIGEST * d]) for d, entry in enumerate(path) if entry in shared})
    out = []
    for entry, parent in order:
        ids = ",".join(map(str, ends[entry]))
        closed = entry not in shared
        out.append((
            first[entry], depth[entry], None if parent < 0 or parent in shared else first[parent], count[entry], children[entry], leaves[entry], saved[entry],
            hashlib.sha256(ids.encode()).hexdigest() if closed else ids, keys.get(entry), keys.get(parent), shard,
        ))
    frame = pd.DataFrame(out, columns=[part.split()[0] for part in NODES.split(", ")])
    return frame.astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may add ids without turns.
    ``conv_id`` is the smallest member (a conversation that starts with the sequence) and
    ``parent_conv_id`` that of the sequence without its last turn. ``n_convs`` counts members,
    ``n_children`` the sequences one turn longer, ``n_leaves`` those below (or the node itself)
    that nothing follows. ``saved_tokens`` adds up, over the node and all below, the bytes of the last
    text for every member but one. ``ends_sha256`` is the digest of the ids of members that end there.

    Turns are taken by number, null first; those that share a number by a digest of role and text. A null
    role or text is empty; rows with a null ``conv_id`` are ignored. Other columns are ignored.
    Without conversations there are no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    same = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    one = F.struct(F.col("turn").cast("long").alias("turn"), same.alias("same"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    whole = whole.select("conv_id", F.array_join("all.same", "").alias("turns"), F.col("all.size").alias("sizes"))
    ordered = with_neighbours(with_row_number(whole, "turns", "conv_id", name="place"), shard_size, "place")
    nodes = materialize(ordered.groupBy("block").applyInPandas(lambda rows: shard_nodes(rows, shard_size), NODES))

    parts = nodes.where("node IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in COUNTS]
    ends = joined_sha256(parts.where("ends != ''"), "node", "shard", "ends", ",").withColumnRenamed("sha256", "ends")
    merged = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), *sums)
    merged = materialize(merged.join(ends, "node", "left").fillna(EMPTY_SHA256, "ends"))

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.col("ends").alias("ends_sha256")]
    own = nodes.where("node IS NULL")
    parents = sent_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), row_bytes=128)
    below = own.where("parent IS NOT NULL").unionByName(merged, allowMissingColumns=True).drop("parent_conv_id").join(parents, "parent", "left")
    return own.where("parent IS NULL").select(columns).unionByName(below.select(columns))
