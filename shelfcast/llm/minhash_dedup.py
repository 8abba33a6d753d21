"""Near-duplicate documents by word shingles.

Documents are linked if their sets of word shingles have a Jaccard similarity of at
least ``threshold``; linked documents, directly or through others, form a component.

1. Each document gets a MinHash signature. Documents with equal sets become one class.
2. Signature-coordinate inverted join: a class is posted under each pair of coordinate
   and value. Similar sets agree in at least ``matches`` coordinates (missed with a
   chance below one in a million), so a class whose values are shared in fewer places is
   done, and any two similar classes meet in the lists of their rarest values even if each
   skips its ``matches - 1`` most frequent ones. The long lists of common passages are never walked.
3. In each list, every class is compared with the most typical one only (the class whose
   values are the most frequent), first by signature and then by the full sets. That joins a
   group of any size with as many comparisons as it has classes.
4. Lists whose classes are still in several components are finished completely, in blocks of
   bounded size: coordinates that agree are counted for all pairs of classes, and pairs of different
   components with enough of them are compared by their full sets, each in one list only. The
   count grows with the square of such a list, but it is spread over tasks and returns a row per
   class, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.blocks import dump_sorted, load_sorted
from shelfcast.llm.components import connected_components
from shelfcast.llm.text import Words, chain, mix, slices, windows
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

COORDINATES = 32
#: Classes of a list that one task compares with as many others.
BLOCK = 500
_SCALES = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_DOC_SHIFT = np.uint64(48)


def least_matches(threshold: float, missed: float = 1e-6) -> int:
    """The most coordinates that sets of this similarity agree in, but for a chance of ``missed``."""
    below = 0.0
    for k in range(COORDINATES + 1):
        below += comb(COORDINATES, k) * threshold**k * (1 - threshold) ** (COORDINATES - k)
        if below > missed:
            return max(1, k)
    return COORDINATES


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as 48-bit hashes in order, and where each text's begin.

    A text with fewer words than ``size`` has one shingle, its whole sequence; one without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    whole = words.whole_windows(size)
    values, docs = [windows(hashes, size)[whole]], [words.doc[whole]]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        values.append(mix(windows(hashes, n)[words.first[short]] + np.uint64(n)) if len(short) else hashes[:0])
        docs.append(short)
    tagged = np.concatenate(values) >> np.uint64(16) | np.concatenate(docs).astype(np.uint64) << _DOC_SHIFT
    tagged.sort()
    tagged = tagged[np.append(True, tagged[1:] != tagged[:-1])[: len(tagged)]]
    first = np.searchsorted(tagged, np.arange(len(texts) + 1, dtype=np.uint64) << _DOC_SHIFT)
    return tagged & np.uint64((1 << 48) - 1), first


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, and the coordinate-value pairs of the signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, first = shingle_sets(batch["text"], size)
            counts = np.diff(first)
            filled, starts = counts > 0, first[:-1][counts > 0]
            sums, pairs = np.zeros((2, len(batch)), dtype=np.uint64), np.zeros((len(starts), COORDINATES), dtype=np.uint64)
            if len(starts):
                mixed = mix(sets)
                sums[:, filled] = np.add.reduceat(mixed, starts), np.add.reduceat(mix(mixed), starts)
                for k, scale in enumerate(_SCALES):
                    pairs[:, k] = chain(np.minimum.reduceat(mixed * scale, starts), scale)
            ends = np.concatenate([[0], np.cumsum(filled * COORDINATES)]).astype(np.int32)
            signature = pa.ListArray.from_arrays(ends, pairs.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), *map(pa.array, sums.view(np.int64)), signature], names=["doc_id", "n_shingles", "set1", "set2", "signature"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set1 long, set2 long, signature array<long>")


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """``(pair, doc_id, weight)``: each class under the rarest of its pairs that others share."""
    pairs = classes.select("doc_id", F.explode("signature").alias("pair"))
    shared = pairs.groupBy("pair").count().where("count > 1")
    own = pairs.join(shared, "pair").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"), F.sum("count").alias("weight"))
    rarest = F.slice("pairs", 1, F.size("pairs") - (matches - 1))
    return own.where(F.size("pairs") >= matches).select("doc_id", "weight", F.explode(rarest["pair"]).alias("pair"))


def _compared(pairs: DataFrame, sets: DataFrame, matches: int, threshold: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose signatures match often enough and whose full sets are similar."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, known = np.zeros(len(batch), dtype=bool), (None, None)
            for i, (a, left, right) in enumerate(zip(batch["a"].to_pylist(), batch["left"], batch["right"])):
                if known[0] != a:
                    known = a, load_sorted(left.as_py())[0]
                x, y = known[1], load_sorted(right.as_py())[0]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= round(100 * threshold) * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))

    left = sets.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("right"))
    near = pairs.join(left, "a").join(right, "b").where(F.size(F.array_intersect("sa", "sb")) >= matches)
    return materialize(near.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long"))


def near_duplicate_components(docs: DataFrame, size: int = 5, threshold: float = 0.8, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the component, and ``kept`` marks the document
    that has it. Words are lower-cased (A-Z). A document without words, or with a null text or a
    null id, links with nothing and is kept. Rows that share an id count as one document with
    the links of each. Other columns are ignored. ``threshold`` is taken in whole percent.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    matches = least_matches(threshold)
    signed = materialize(signatures(docs, size))
    whole = ["n_shingles", "set1", "set2"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(whole).agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature"))
    postings = materialize(_postings(classes, matches))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch["text"], size)
            packed = pa.array([dump_sorted(values[a:b]) for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["signature"], batch["posted"], packed], names=["doc_id", "signature", "posted", "shingles"])

    posted = F.transform("signature", lambda pair: F.array_contains(F.col("pairs"), pair))
    wanted = postings.groupBy("doc_id").agg(F.collect_set("pair").alias("pairs")).join(classes.select("doc_id", "signature"), "doc_id")
    wanted = wanted.select("doc_id", "signature", posted.alias("posted"))
    sets = materialize(docs.join(wanted, "doc_id").mapInArrow(pack, "doc_id long, signature array<long>, posted array<boolean>, shingles binary"))

    typical = postings.groupBy("pair").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("a"))
    stars = postings.join(typical, "pair").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = _compared(stars, sets, matches, threshold)
    links = links.union(_finish(postings, sets, connected_components(links), matches, threshold))

    found = connected_components(links).withColumnRenamed("node", "first")
    groups = classes.select(*whole, F.col("doc_id").alias("first")).join(found, "first", "left").select(*whole, F.coalesce("component", "first").alias("component"))
    joined = signed.join(groups, whole, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _finish(postings: DataFrame, sets: DataFrame, components: DataFrame, matches: int, threshold: float) -> DataFrame:
    """Links that join the components within lists that hold several.

    A list of two classes is done, since one of them was the most typical. Longer ones are cut
    into blocks, and a task compares one or two of these. It returns a local component for each
    class, never pairs.
    """
    placed = postings.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("pair", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    lists = placed.groupBy("pair").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    several = lists.where("x <> y and n > 2").select("pair", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    cut = placed.join(several, "pair").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    units = cut.select("pair", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "component", "doc_id").join(sets, "doc_id")
    return materialize(units.groupBy("pair", "low", "high").applyInArrow(lambda rows: _compare_block(rows, matches, threshold), "a long, b long").distinct())


def _candidates(rows: pa.Table, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows from different components whose signatures agree in ``matches`` places.

    Two classes may meet in several lists; they are a pair in that of the smallest value only.
    """
    pair, low, high = (rows[c][0].as_py() for c in ("pair", "low", "high"))
    part, component = rows["part"].to_numpy(), rows["component"].to_numpy()
    signature, posted = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES) for c in ("signature", "posted"))
    a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
    agree, met = np.zeros((len(a), len(b)), dtype=np.int8), component[a][:, None] == component[b]
    for k in range(COORDINATES):
        equal = signature[a, k][:, None] == signature[b, k]
        agree += equal
        met |= equal & (posted[a, k] & (signature[a, k] < pair))[:, None] & posted[b, k]
    i, j = np.nonzero((agree >= matches) & ~met)
    once = (i < j) | (low != high)
    return a[i[once]], b[j[once]]


def _compare_block(rows: pa.Table, matches: int, threshold: float) -> pa.Table:
    """Each class of a block, or of two, with the smallest that it reaches by links between them."""
    ids = rows["doc_id"].to_numpy()
    left, right = _candidates(rows, matches)
    used = np.unique(np.concatenate([left, right]))
    shingles = [load_sorted(body)[0] for body in rows["shingles"].take(pa.array(used)).to_pylist()]
    size = np.array([len(x) for x in shingles], dtype=np.int64)
    _, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles]), return_inverse=True)
    sets = np.split(numbers, np.cumsum(size)[:-1]) if len(size) else []
    i, j = np.searchsorted(used, left), np.searchsorted(used, right)
    linked, inside = np.zeros(len(i), dtype=bool), np.zeros(len(numbers), dtype=bool)
    cuts = np.flatnonzero(np.diff(i, prepend=-1, append=-1)).tolist()  # pairs are in the order of their left side
    for start, end in zip(cuts, cuts[1:]):
        one, others = i[start], j[start:end]
        inside[sets[one]] = True
        upto = np.concatenate([[0], np.cumsum(inside[np.concatenate([sets[x] for x in others])])])
        both = np.diff(upto[np.concatenate([[0], np.cumsum(size[others])])])
        linked[start:end] = (both > 0) & (100 * both >= round(100 * threshold) * (size[one] + size[others] - both))
        inside[sets[one]] = False
    left, right = left[linked], right[linked]
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
    return pa.table({"a": label[label != ids], "b": ids[label != ids]})


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one of each stays."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_components(docs, size=3, threshold=0.85)
