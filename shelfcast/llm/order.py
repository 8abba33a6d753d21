"""Work on rows in a global order without a task that holds them all."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.storage import materialize

#: A side of a join is sent to every task up to this size; beyond it, both sides are shuffled.
BROADCAST_BYTES = 16 << 20
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def with_neighbours(numbered: DataFrame, size: int, number: str) -> DataFrame:
    """Rows numbered from 0 without gaps, with the long ``block``: ``size`` numbers in a row make one.

    The row before a block and the one after it are in that block too, so each row can be
    compared with the rows next to it. Rows of a block are those with ``number div size = block``.
    """
    near = F.array(*(F.floor((F.col(number) + step) / size) for step in (-1, 0, 1)))
    return numbered.withColumn("block", F.explode(F.array_distinct(near))).where("block >= 0")


def sent_if_small(rows: DataFrame, row_bytes: int) -> DataFrame:
    """``rows``, computed once, and marked for broadcast if they are few; ``row_bytes`` is what one takes at most."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() * row_bytes <= BROADCAST_BYTES else rows


def joined_sha256(rows: DataFrame, key: str, order: str, part: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: the digest of each key's parts, joined in the given order.

    Parts stream through the task in sorted order, so a key may have any number of them.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for k, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if state is None or k != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, hashlib.sha256()
                else:
                    state.update(between)
                state.update(text.encode())
            yield made(done)
        if state is not None:
            yield made([(current, state.hexdigest())])

    def made(done: list[tuple]) -> pa.RecordBatch:
        keys, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], names=[key, "sha256"])

    kind = {"bigint": pa.int64(), "string": pa.string()}[dict(rows.dtypes)[key]]
    ordered = rows.select(key, order, part).repartition(key).sortWithinPartitions(key, order)
    return ordered.select(key, part).mapInArrow(digest, f"`{key}` {dict(rows.dtypes)[key]}, sha256 string")
