"""Removal of passages that repeat word for word across a corpus.

A window of ``window`` words is a repeat if the same words also start earlier: in a
document with a smaller id, or earlier in the same document. Every word that such a
window covers is removed, so a maximal repeat goes as a whole and its first copy stays.

Repeats are found through fixed-block anchors. Cut each document into adjacent
reference blocks of half a window: any repeated window holds one of them whole. So

1. the reference blocks are indexed by their hash and every rolling window of the
   same length probes the index; a hash that occurs twice or more, once as a
   reference block, is an anchor;
2. around each anchor the match is extended: the full windows over it are compared
   by 96 bits of hash, and the first in corpus order is kept. Runs of repeated
   windows are the maximal exact repeats.

Probes travel as packed distinct keys for each block of documents (`blocks`), cut to
the bits that a corpus of this size needs, since a false anchor only costs a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.blocks import REQUEST, answer, answers_in_order, requests, text_blocks
from shelfcast.llm.text import Words, mix, windows
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

BLOCK_BYTES = 4 << 20
#: Bits of an anchor's hash beyond those that number every byte of the corpus: about one false anchor in a thousand.
SPARE_BITS = 10
_LAST = np.int64(2**63 - 1)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, text: str = "text", doc_id: str = "doc_id", keep_spacing: bool = True
) -> DataFrame:
    """``docs`` with repeats removed from ``text``, and the longs ``n_words`` and ``n_removed``.

    What is left of a text is joined by one space; with ``keep_spacing``, texts that
    lose nothing stay as they are. Windows are judged on the input, not on what is left.
    A null text has no words; it stays null with ``keep_spacing`` and becomes empty
    without. Ids are integers; rows that share one are ordered by where they lie in the
    input, and null ids come last. Input columns named ``n_words`` or ``n_removed`` are
    replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    out = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = docs.columns
    table = text_blocks(docs, text, doc_id, BLOCK_BYTES)
    ranges, part = table.ranges, window // 2
    spare = max(1, 64 - SPARE_BITS - table.text_bytes().bit_length())
    cut = ~np.uint64((1 << spare) - 1)

    def probes(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rolling windows of reference length: their hashes, and where they are whole and lie on a reference block."""
        whole = words.whole_windows(part)
        return windows(hashes, part) & cut, whole, whole & ((np.arange(len(words)) - words.first[words.doc]) % part == 0)

    def distinct(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct probes, and whether each occurs more than once and as a reference block."""
        rolling, whole, reference = probes(words, hashes)
        ordered = np.sort((rolling | reference)[whole])  # the lowest bit is free: it marks reference blocks
        keys = ordered & cut
        start = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        end = np.append(start[1:], len(keys))[: len(start)]
        return keys[start], end - start > 1, (ordered[end - 1] & np.uint64(1)).astype(bool)

    def ask_anchors(batch: pa.RecordBatch, block: int) -> Iterator[dict]:
        words = Words(batch[text])
        return requests(block, ranges, *distinct(words, words.hashes()))

    def find_anchors(keys: np.ndarray, group: np.ndarray, blocks: np.ndarray, repeated: np.ndarray, reference: np.ndarray) -> list[np.ndarray]:
        times = np.bincount(group, weights=1 + repeated)
        return [((times > 1) & (np.bincount(group, weights=reference) > 0))[group]]

    def extended(words: Words, answered: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """Where the full windows over anchors start, their hashes, and each one's first place in this block."""
        hashes = words.hashes()
        (anchor,) = answers_in_order(answered[answered["range"] < ranges], "?")
        anchors = np.append(distinct(words, hashes)[0][anchor], ~np.uint64(0))
        rolling, whole, _ = probes(words, hashes)
        hit = whole & (anchors[np.searchsorted(anchors, rolling)] == rolling)
        hits = np.concatenate([[0], np.cumsum(hit), np.full(window, hit.sum())])
        at = np.arange(len(words))
        start = np.flatnonzero(words.whole_windows(window) & (hits[at + window - part + 1] > hits[at]))
        full = windows(hashes, window)[start]
        keys, first, which = np.unique(full, return_index=True, return_inverse=True)
        check = windows(mix(hashes), window)[start[first]] >> np.uint64(32)
        return start, keys, first, which, check.astype(np.uint32)

    def ask_repeats(batch: pa.RecordBatch, block: int, answered: pd.DataFrame) -> Iterator[dict]:
        words = Words(batch[text])
        start, keys, first, _, check = extended(words, answered)
        ids = pc.fill_null(batch[doc_id].cast(pa.int64()), int(_LAST)).to_numpy(zero_copy_only=False)
        return requests(block, ranges, keys, check, ids[words.doc[start[first]]])

    def find_repeats(keys: np.ndarray, group: np.ndarray, blocks: np.ndarray, check: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        order = np.lexsort((ids, check, group))  # stable: equal ids stay in block order
        later = np.zeros(len(group), dtype=bool)
        later[order[1:]] = (group[order[1:]] == group[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
        return [later]

    def remove(batch: pa.RecordBatch, block: int, answered: pd.DataFrame) -> pa.RecordBatch:
        words = Words(batch[text])
        start, _, first, which, _ = extended(words, answered)
        (later,) = answers_in_order(answered[answered["range"] >= ranges], "?")
        repeat = start[later[which] | (first[which] != np.arange(len(start)))]
        edge = np.bincount(repeat, minlength=len(words) + window) - np.bincount(repeat + window, minlength=len(words) + window)[: len(words) + window]
        gone = np.cumsum(edge)[: len(words)] > 0
        removed = np.bincount(words.doc, weights=gone, minlength=len(batch)).astype(np.int64)
        texts = words.joined(~gone)
        if keep_spacing:
            texts = pc.if_else(pa.array(removed > 0), texts, batch[text])
        columns = [texts if name == text else batch[name] for name in names]
        return pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(removed)], names=out.names)

    anchors = materialize(answer(table.map(ask_anchors, REQUEST), find_anchors))
    repeats = answer(table.map(ask_repeats, REQUEST, anchors), find_repeats)
    return table.map(remove, out, anchors.union(repeats.withColumn("range", F.col("range") + ranges)))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 20-word repeat removal takes from every document, with a digest of the words that stay."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    kept = remove_repeated_passages(docs, window=20, keep_spacing=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
