"""Reproducible shuffle of a corpus into shards of equal counts.

Documents are numbered in the order of their ids, and a Feistel network permutes the
numbers: a few rounds of a keyed hash on the two halves of the number's bits, which can be
run backwards. The bits cover up to four times as many numbers as there are documents, so
a result beyond the last document is permuted again until it falls among them (cycle
walking). A document's place in the shuffled corpus, and so its shard and slot, follow
from its number, the count and the seed alone, and `number_at` finds the document for a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfcast.llm.text import mix
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

ROUNDS = 6


def _walk(numbers: np.ndarray, count: int, seed: int, rounds: range) -> np.ndarray:
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed * ROUNDS + 1))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & low
        for r in rounds:
            if rounds.step > 0:
                left, right = right, left ^ (mix(right + keys[r]) & low)
            else:
                left, right = right ^ (mix(left + keys[r]) & low), left
        out[outside] = left << half | right
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


def place_of(numbers: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Places in the shuffle of ``count`` documents of those with these numbers."""
    return _walk(numbers, count, seed, range(ROUNDS))


def number_at(places: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """The numbers of the documents at these places."""
    return _walk(places, count, seed, range(ROUNDS - 1, -1, -1))


def assign_shards(docs: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Shards differ by one document at most. ``order`` names the columns that number the
    documents; rows equal in all of them are interchangeable. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    numbered = with_row_number(docs.drop("shard", "slot"), *order, name="slot")
    count = numbered.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = place_of(batch["slot"].to_numpy(), count, seed)
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "slot"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array((at % shards).astype(np.int32)), pa.array(at // shards)], names=names)

    schema = StructType([*docs.drop("shard", "slot").schema, StructField("shard", IntegerType()), StructField("slot", LongType())])
    names = schema.names
    return numbered.mapInArrow(place, schema)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over 40 shards whose counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = materialize(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    placed = assign_shards(sized, 40, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
