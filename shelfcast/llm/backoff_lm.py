"""Katz backoff language model over the words of a corpus.

The model of order ``n`` holds the training counts of all sequences of up to ``n``
tokens. A sequence that was seen ``r`` times is discounted to ``r*`` by the
Good-Turing estimate (for ``r`` up to 5; above, counts are trusted), and what a
context loses that way is shared out to the words not seen after it, in
proportion to the model of the next lower order:

    P(w | h) = c*(h w) / C(h)              if h w was seen
             = alpha(h) P(w | shorter h)   otherwise

``alpha`` is computed from the exact sums over all words seen after ``h``, so the
probabilities of all known words and of "any unknown word" add up to one after every
context. At order one the lost mass is that of an unknown word.

Counts and backoff weights live in tables partitioned by ranges of the sequence's
hash; every block of documents asks them once for its distinct sequences (`blocks`)
and then evaluates each of its tokens recursively. Nothing is pruned or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.blocks import REQUEST, answer, answers_in_order, distinct_keys, finished_shuffles_removed, load, requests, text_blocks
from shelfcast.llm.text import Words, chain, mix
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

BLOCK_BYTES = 8 << 20
#: Counts up to this are discounted.
TRUSTED = 5
_END, _BEFORE = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)
_ORDER_BITS = np.uint64(7)

SCORES = [("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")]


def discounted_counts(counts_of_counts: np.ndarray) -> np.ndarray:
    """``r*`` for r = 0..5, from the numbers of sequences seen 1..6 times.

    Katz's form, which leaves counts above 5 alone. Where the Good-Turing estimate of a
    small corpus is not between 0 and ``r``, half a count is taken off instead.
    """
    n = np.concatenate([[0.0], counts_of_counts.astype(float)])
    out = np.arange(TRUSTED + 1, dtype=float)
    tail = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        turing = (r + 1) * n[r + 1] / n[r] / r if n[r] else 0.0
        share = (turing - tail) / (1 - tail) if tail < 1 else 0.0
        out[r] = r * share if 0 < share < 1 else r - 0.5
    return out


class _Tokens:
    """Tokens of a block: each document's words, then one end."""

    def __init__(self, batch: pa.RecordBatch, text: str, order: int):
        words = Words(batch[text], lower=True)
        self.first = words.first + np.arange(len(batch) + 1)
        self.doc = np.repeat(np.arange(len(batch)), words.counts + 1)
        token = np.full(len(self.doc), _END)
        token[np.arange(len(words)) + words.doc] = words.hashes()
        place = np.arange(len(token)) - self.first[self.doc]
        # the context of each order, and the sequence that it makes with the token; its order is in the lowest bits
        self.context, self.sequence = [mix(np.zeros_like(token))], []
        for k in range(order):
            if k:
                before = np.where(place >= k, np.roll(token, k), _BEFORE)
                self.context.append(chain(before, self.context[-1]))
            self.sequence.append(chain(self.context[k], token) & ~_ORDER_BITS | np.uint64(k))

    def before(self, values: np.ndarray, first: np.ndarray | bool) -> np.ndarray:
        """For each token the value of the token before it; ``first`` for the first of a document."""
        out = np.roll(values, 1)
        out[self.first[:-1]] = first
        return out


def total_counts(keys: np.ndarray, group: np.ndarray, blocks: np.ndarray, times: np.ndarray) -> list[np.ndarray]:
    """Each sequence's count, and the one block that adds it to the sums of its context."""
    total = np.bincount(group, weights=times)
    return [total[group].astype(np.int64), np.diff(group, prepend=-1) > 0]


def score_texts(docs: DataFrame, train: Column, order: int = 2, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``train`` holds.

    Returns ``doc_id``, ``trained_on`` and, for each row of ``docs``: ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``score``, and ``base_score``,
    the score of single-word counts with 0.1 added to each. Words are lower-cased (A-Z).
    A null or empty text is one end token. With no training rows, every token is unknown
    and has probability one under the model's single class of unknown words. Other columns are ignored.
    """
    with finished_shuffles_removed(docs.sparkSession):
        return _scores(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("trained_on")), order)


def _scores(rows: DataFrame, order: int) -> DataFrame:
    table = text_blocks(rows, "text", "doc_id", BLOCK_BYTES)
    ranges = table.ranges

    def ask_counts(batch: pa.RecordBatch, block: int) -> Iterator[dict]:
        tokens = _Tokens(batch, "text", order)
        learnt = batch["trained_on"].to_numpy(zero_copy_only=False)[tokens.doc]
        # distinct sequences, and how often they stand in training rows
        keys, _, which = distinct_keys(np.concatenate(tokens.sequence))
        times = np.bincount(which, weights=np.tile(learnt, order), minlength=len(keys)).astype(np.uint32)
        tested = np.bincount(which, weights=np.tile(~learnt, order), minlength=len(keys)) > 0
        return requests(block, ranges, keys, times, tested)

    def total(keys: np.ndarray, group: np.ndarray, blocks: np.ndarray, times: np.ndarray, tested: np.ndarray) -> list[np.ndarray]:
        """Each sequence's count, its owner, and whether it stands in any text that isn't learnt from."""
        return [*total_counts(keys, group, blocks, times), np.bincount(group, weights=tested)[group] > 0]

    def count_counts(keys: np.ndarray, group: np.ndarray, blocks: np.ndarray, times: np.ndarray, tested: np.ndarray) -> np.ndarray:
        """For each order: sequences seen 1 to 6 times, distinct ones, and all."""
        total = np.bincount(group, weights=times).astype(np.int64)
        level = (keys[np.diff(group, prepend=-1) > 0] & _ORDER_BITS).astype(np.int64)
        return np.concatenate([_profile(total[level == k]) for k in range(order)])

    counts = materialize(answer(table.map(ask_counts, REQUEST), total, count_counts))
    found = [load(r.body)[0] for r in counts.where("block = -1").select("body").toLocalIterator()]
    totals = reduce(np.add, found, np.zeros(order * (TRUSTED + 3), dtype=np.int64)).reshape(order, -1)
    discounts = [discounted_counts(row[: TRUSTED + 1]) for row in totals]
    n_distinct, n_train = (int(x) for x in totals[0, TRUSTED + 1 :])
    lost = sum((r - discounts[0][r]) * totals[0, r - 1] for r in range(1, TRUSTED + 1))
    single = (n_train, lost) if lost else (n_train + 1, 1)  # what all words share, and what is left to unknown ones

    def discounted(count: np.ndarray, level: int) -> np.ndarray:
        return np.where(count > TRUSTED, count, discounts[level][np.minimum(count, TRUSTED)])

    def read_counts(tokens: _Tokens, answered: pd.DataFrame) -> list[np.ndarray]:
        """By order and token: the sequence's count, whether it adds to its context's sums here, and whether it is tested."""
        _, first, which = distinct_keys(np.concatenate(tokens.sequence))
        count, owned, tested = answers_in_order(answered[answered["range"] < ranges], "q??")
        adds = np.zeros(len(which), dtype=bool)
        adds[first[owned & (count > 0)]] = True
        return [x.reshape(order, -1) for x in (count[which], adds, tested[which])]

    def contexts(tokens: _Tokens, seen: np.ndarray, adds: np.ndarray, tested: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Each token's context: its count, whether it is tested, and whether this token needs or adds to its sums.

        A context is itself a counted sequence, the one that ends before the token. Its sums matter in two
        cases only: it is so frequent that all counts after it may be trusted, or a tested text has it.
        """
        count = tokens.before(seen[k - 1], seen[0][tokens.first[1:] - 1])  # texts begin as often as they end
        tests = tokens.before(tested[k - 1], True)
        return count, tests, (count > TRUSTED) | tests & (count > 0) & ((seen[k] == 0) | adds[k])

    def evaluate(tokens: _Tokens, answered: pd.DataFrame, known: list[np.ndarray], orders: int) -> np.ndarray:
        """Each token's probability by the model of up to ``orders`` tokens."""
        seen = known[0]
        p = np.where(seen[0] > 0, discounted(seen[0], 0), single[1]) / single[0]
        for k in range(1, orders):
            share, _, used = contexts(tokens, *known, k)
            _, _, context = distinct_keys(tokens.context[k][used])
            trusted, weight = answers_in_order(answered[answered["range"] // ranges == k], "?d")
            left = np.ones(len(p))
            left[used] = weight[context]
            share[used] += trusted[context]
            p = np.where(seen[k] > 0, discounted(seen[k], k), left * p) / np.maximum(share, 1)
        return p

    def ask_contexts(batch: pa.RecordBatch, block: int, answered: pd.DataFrame, k: int) -> Iterator[dict]:
        """For each context: what the counts after it lose, and the probability of what was seen by the lower order."""
        tokens = _Tokens(batch, "text", order)
        seen, adds, _ = known = read_counts(tokens, answered)
        p = evaluate(tokens, answered, known, k)
        _, tests, used = contexts(tokens, *known, k)
        keys, _, context = distinct_keys(tokens.context[k][used])
        count, adds = seen[k][used], adds[k][used]
        per_context = lambda x: np.bincount(context, weights=x, minlength=len(keys))
        # the backoff weight is only asked where a token was never seen after its context
        return requests(block, ranges, keys, per_context(count == 0) > 0, per_context(adds * (count - discounted(count, k))), per_context(adds * tests[used] * p[used]))

    def weigh(keys: np.ndarray, group: np.ndarray, blocks: np.ndarray, asked: np.ndarray, *sums: np.ndarray) -> list[np.ndarray]:
        """Whether nothing was discounted after each context, and if asked its backoff weight times its count."""
        lost, lower = (np.bincount(group, weights=x) for x in sums)
        trusted = lost == 0  # one more count is set aside
        return [trusted[group], np.where(asked, ((lost + trusted) / np.maximum(1 - lower, 1e-300))[group], 0.0)]

    def score(batch: pa.RecordBatch, block: int, answered: pd.DataFrame) -> pa.RecordBatch:
        tokens = _Tokens(batch, "text", order)
        seen, *_ = known = read_counts(tokens, answered)
        p, seen = evaluate(tokens, answered, known, order), seen[0]
        base = (seen + 0.1) / (n_train + 0.1 * (n_distinct + 1))
        total = lambda x: np.bincount(tokens.doc, weights=x, minlength=len(batch))
        columns = [np.diff(tokens.first), total(seen > 0).astype(np.int64), np.full(len(batch), n_train), total(np.log10(base)), total(np.log10(p))]
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["trained_on"], *map(pa.array, columns)], names=names)

    answers = counts.where("block >= 0")
    for k in range(1, order):
        weights = materialize(answer(table.map(lambda *x, k=k: ask_contexts(*x, k), REQUEST, answers), weigh))
        answers = answers.union(weights.withColumn("range", F.col("range") + k * ranges))
    scores = rows.select("doc_id", "trained_on").schema
    for name, kind in SCORES:
        scores = scores.add(name, kind)
    names = scores.names
    result = materialize(table.map(score, scores, answers))
    table.drop()
    return result


def _profile(counts: np.ndarray) -> list[int]:
    return [*(np.count_nonzero(counts == r) for r in range(1, TRUSTED + 2)), np.count_nonzero(counts), counts.sum()]


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a three-word model learnt from nine tenths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scores = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0, order=3)
    return scores.select("doc_id", (~F.col("trained_on")).alias("held_out"), *(name for name, _ in SCORES))
