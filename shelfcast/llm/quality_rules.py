"""Quality rules whose thresholds come with a guarantee on good documents lost.

Two fixed rules reject texts of under ten words and texts that mostly repeat their own
five-word sequences. The other rules reject a document when a share (of symbols, capitals,
repeated lines or repeated words) exceeds a cutoff that is learnt for each stratum, by
default each language, from labelled documents:

- half of the good labelled documents and all bad ones set an order of ever stricter
  cutoffs for all rules together: each step rejects the most bad documents for a good one;
- the other half tests that order. Each entry is a hypothesis "these cutoffs together reject
  more than ``max_loss`` of the good documents of the stratum", tested by the exact binomial
  distribution, up to the first that isn't refuted. As the order is fixed beforehand, every
  test has the full level, which only the strata share: with probability ``confidence``
  no stratum loses more than its bound;
- of the entries that pass, the one that separates labelled documents best is taken. If none
  passes, as with few labels, no learnt rule applies to that stratum.

Documents without a stratum form one of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import exp, lgamma, log, log1p
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.text import IS_WORD, Words, chain, slices, span_hashes, windows
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
#: Text that a task counts at once; each byte takes some dozens while it does.
BATCH_BYTES = 1 << 20
#: Cutoffs are tested at every twentieth.
STEPS = 20
#: A cutoff is worth it if it rejects this many bad documents for each good one.
BAD_FOR_GOOD = 10

_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


def _counts(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)

    def within(kind: np.ndarray) -> np.ndarray:
        """Bytes of a kind in each text."""
        upto = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return np.diff(upto[offsets])

    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:] = data == 10
    begins[offsets] = True
    start = np.flatnonzero(begins[:-1])
    end = np.append(start[1:], len(data))[: len(start)]
    doc = np.searchsorted(offsets, start, side="right") - 1
    end -= data[end - 1] == 10 if len(end) else 0
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    doc = doc[filled]
    lines = chain(doc.astype(np.uint64), span_hashes(data, start[filled], end[filled]))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(doc, minlength=n)

    whole = np.flatnonzero(words.whole_windows(5))
    _, which, times = np.unique(chain(words.doc[whole].astype(np.uint64), windows(words.hashes(), 5)[whole]), return_inverse=True, return_counts=True)
    again = whole[times[which] > 1]
    edge = np.bincount(again, minlength=len(words) + 5) - np.bincount(again + 5, minlength=len(words) + 5)
    repeated = np.bincount(words.doc, weights=np.cumsum(edge)[: len(words)] > 0, minlength=n)
    return [
        words.counts, within(_STARTS_CHARACTER & IS_WORD), within(_SYMBOL), n_lines - np.bincount(doc[first], minlength=n),
        repeated, n_lines, within(_CAPITAL), within(_LETTER),
    ]


def with_text_counts(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the longs of ``COUNTS``, taken from whole texts; all are 0 for a null text.

    A word is a run of characters other than ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier one of the text, and ``n_repeat_words`` the words in
    five-word sequences that the text has twice or more. Input columns with these names are replaced.
    """
    docs = docs.drop(*COUNTS)
    kept = [c for c in docs.columns if not (drop_text and c == text)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, BATCH_BYTES):
            counts = [pa.array(x.astype(np.int64)) for x in _counts(batch[text])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *counts], names=[*kept, *COUNTS])

    return docs.mapInArrow(count, StructType([*docs.select(kept).schema, *(StructField(c, LongType()) for c in COUNTS)]))


def at_most(k: int, n: int, rate: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    term = lambda i: lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(rate) + (n - i) * log1p(-rate)
    return sum(exp(term(i)) for i in range(min(k, n) + 1)) if n else 1.0


def share(rule: str) -> Column:
    part, whole = SHARES[rule]
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def strictness_order(steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> Iterator[np.ndarray]:
    """Ever stricter cutoffs, one for each column of ``steps``, as long as they reject enough bad documents for the good ones.

    Rows of ``steps`` are kinds of documents, with the numbers of ``good`` and ``bad`` ones; a cutoff rejects larger steps.
    """
    cutoffs, kept = np.full(steps.shape[1], STEPS), np.ones(len(steps), dtype=bool)
    while True:
        best = (0.0, 0, 0)
        for rule in range(steps.shape[1]):
            lost = [np.bincount(steps[kept, rule], weights=n[kept], minlength=STEPS + 1)[::-1].cumsum()[::-1] for n in (good, bad)]
            for cutoff in range(cutoffs[rule] - 1, -1, -1):
                more_good, more_bad = lost[0][cutoff + 1], lost[1][cutoff + 1]
                if more_bad > BAD_FOR_GOOD * more_good:
                    best = max(best, (more_bad / (more_good + 1), rule, cutoff), key=lambda x: x[0])
        if not best[0]:
            return
        cutoffs[best[1]] = best[2]
        kept &= steps[:, best[1]] <= best[2]
        yield cutoffs.copy()


def learn_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str, max_loss: float = 0.05, confidence: float = 0.95) -> dict[str, dict[str | None, float]]:
    """For each rule, the cutoffs by stratum that pass the test.

    ``counted`` has ``doc_id``, ``stratum`` and `COUNTS`; ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad; others are ignored). Rows that share a ``doc_id`` are one label. Labels are only counted by cutoff. A stratum needs
    over a hundred good labels to get a cutoff, which bounds what is returned.
    """
    labelled = counted.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").dropDuplicates(["doc_id"])
    steps = [F.least(F.lit(STEPS), F.ceil(share(r) * STEPS)).cast("int").alias(r) for r in SHARES]
    tests = (F.col("quality") == 1) & (F.xxhash64("doc_id") % 2 == 0)
    rows = labelled.select(F.col(stratum).cast("string").alias("stratum"), "quality", tests.cast("int").alias("tests"), *steps)
    sums = [F.sum(F.col("quality") - F.col("tests")).alias("good"), F.sum(1 - F.col("quality")).alias("bad"), F.sum("tests").alias("tests")]
    counts = materialize(rows.groupBy("stratum", *SHARES).agg(*sums))
    # with fewer tests than this, not even a stratum alone could pass
    least = log(1 - confidence) / log1p(-max_loss)
    level = (1 - confidence) / max(counts.groupBy("stratum").agg(F.sum("tests").alias("n")).where(F.col("n") >= least).count(), 1)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        steps, good, bad, tests = rows[list(SHARES)].to_numpy(), *(rows[c].to_numpy() for c in ("good", "bad", "tests"))
        n, best = int(tests.sum()), (0, None)
        for cutoffs in strictness_order(steps, good, bad):
            gone = (steps > cutoffs).any(axis=1)
            lost = int(tests[gone].sum())
            if lost > max_loss * n or at_most(lost, n, max_loss) > level:
                break
            best = max(best, (bad[gone].sum() - BAD_FOR_GOOD * (good[gone].sum() + lost), cutoffs), key=lambda x: x[0])
        chosen = [] if best[1] is None else [(rows["stratum"].iloc[0], r, c / STEPS) for r, c in zip(SHARES, best[1]) if c < STEPS]
        return pd.DataFrame(chosen, columns=["stratum", "rule", "cutoff"])

    out: dict[str, dict[str | None, float]] = {}
    for row in counts.groupBy("stratum").applyInPandas(choose, "stratum string, rule string, cutoff double").toLocalIterator():
        out.setdefault(row.rule, {})[row.stratum] = row.cutoff
    return out


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def passes(cutoffs: dict[str, dict[str, float]], stratum: str) -> Column:
    """Whether a row with `COUNTS` passes the fixed rules and the learnt ones of its stratum."""
    above = [(F.col(stratum).cast("string").eqNullSafe(F.lit(s).cast("string"))) & (share(rule) > c) for rule, by in cutoffs.items() for s, c in by.items()]
    return ~reduce(or_, above, base_failed())


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are; a null text has no words and goes."""
    counted = materialize(with_text_counts(docs.select("doc_id", stratum, "text"), drop_text=True))
    rule = passes(learn_cutoffs(counted, labels, stratum), stratum)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(stratum), F.col("text"))
    return with_text_counts(row, drop_text=True).where(rule).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "lang", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    counted = materialize(with_text_counts(docs, drop_text=True))
    verdict = passes(learn_cutoffs(counted, labels, "lang"), "lang")
    return counted.select("doc_id", *COUNTS[:5], base_failed().alias("base_failed"), verdict.alias("kept"))
