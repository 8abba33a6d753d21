"""Corpus-wide questions about hashed keys, asked by blocks of documents.

Counting every word sequence of a corpus as rows would shuffle many times the
text itself. Here the documents are first written as blocks of a few megabytes
(`text_blocks`). Each block then sends its distinct keys once, sorted and packed,
to the task that owns their range of hash values, and gets one packed answer
back (`ask`). A sequence that fills a third of the corpus therefore costs one key
for each block, and hash ranges stay even whatever is frequent.

The number of key ranges is ``spark.sql.shuffle.partitions``, so memory for each
task is set the way it is for any shuffle. Blocks lie in a bucketed table in the
shared folder: later joins with the answers don't shuffle the text again, and a
lost executor costs no recomputation.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.text import slices
from shelfcast.sources.storage import FileSystem, warehouse_root

REQUEST = "block long, range int, body binary"
#: So many entries are put in order at once.
PART_ENTRIES = 1 << 20


def dump(*arrays: np.ndarray) -> bytes:
    """Pack arrays, byte by byte of their items, so that equal high bytes take no room."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    parts = []
    for a in arrays:
        raw = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), -1)
        parts.append((a.dtype.str, len(a), [squeeze(np.ascontiguousarray(raw[:, k])) for k in range(raw.shape[1])] if len(a) else []))
    return pickle.dumps(parts)


def load(body: bytes) -> list[np.ndarray]:
    expand = zstandard.ZstdDecompressor().decompress
    out = []
    for kind, n, columns in pickle.loads(body):
        raw = np.empty((n, np.dtype(kind).itemsize), dtype=np.uint8)
        for k, column in enumerate(columns):
            raw[:, k] = np.frombuffer(expand(column), dtype=np.uint8)
        out.append(raw.reshape(-1).view(kind))
    return out


def dump_sorted(keys: np.ndarray, *arrays: np.ndarray) -> bytes:
    return dump(np.diff(keys, prepend=np.uint64(0)), *arrays)


def load_sorted(body: bytes) -> list[np.ndarray]:
    gaps, *arrays = load(body)
    return [np.cumsum(gaps, dtype=np.uint64), *arrays]


class BlockTable:
    """Documents as rows ``(block, body)``; ``drop`` removes the folder that this object wrote."""

    def __init__(self, spark: SparkSession, rows: DataFrame):
        self.spark = spark
        self.ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = f"{warehouse_root(spark)}/blocks/{uuid.uuid4().hex}"
        name = f"blocks_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.ranges, "block").option("path", self.path).saveAsTable(name)
        self.rows = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # the files stay: the table is external

    def text_bytes(self) -> int:
        return self.rows.agg(F.sum("text_bytes")).first()[0] or 0

    def drop(self) -> None:
        FileSystem(self.spark).delete(self.path)

    def map(self, work: Callable[..., Iterable[dict] | pa.RecordBatch], schema: str | StructType, answers: DataFrame | None = None) -> DataFrame:
        """``work(documents, block, answers to the block)`` for each block; it gives rows, or a record batch, of ``schema``."""
        kind = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

        def done(block: int, body: bytes, *answered: pd.DataFrame) -> pa.Table:
            out = work(read_block(body), block, *answered)
            if isinstance(out, pa.RecordBatch):
                return pa.Table.from_arrays([c.cast(f.type) for c, f in zip(out.columns, kind)], schema=kind)
            return pa.Table.from_pylist(list(out), schema=kind)

        def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, body in zip(batch["block"], batch["body"]):
                    yield from done(block.as_py(), body.as_py()).to_batches()

        def answered(block: pa.Table, rows: pa.Table) -> pa.Table:
            return pa.concat_tables([kind.empty_table(), *(done(b.as_py(), body.as_py(), rows.to_pandas()) for b, body in zip(block["block"], block["body"]))])

        if answers is None:
            return self.rows.select("block", "body").mapInArrow(alone, schema)
        return self.rows.select("block", "body").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(answered, schema)


def text_blocks(docs: DataFrame, text: str, order_by: str, max_bytes: int) -> BlockTable:
    """Write ``docs`` as blocks of about ``max_bytes`` of text, each sorted by ``order_by``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, text, max_bytes)):
            batch = batch.take(pc.sort_indices(batch[order_by]))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            size = pc.sum(pc.binary_length(batch[text])).as_py() or 0
            yield pa.RecordBatch.from_pydict({"block": [(task << 32) + i], "text_bytes": [size], "body": [sink.getvalue().to_pybytes()]})

    return BlockTable(docs.sparkSession, docs.mapInArrow(pack, "block long, text_bytes long, body binary"))


def read_block(body: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(body) as stream:
        return stream.read_next_batch()


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 64-bit keys in order, the first place of each, and for every entry the number of its key.

    The low bits of each key make room for its place, so that one plain sort orders both; it takes a
    fraction of the time of a sort of places by key. Keys that differ only in these bits are put in order afterwards.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.arange(len(keys), dtype=np.uint64)
    packed |= keys & ~low
    packed.sort()
    order = (packed & low).view(np.int64)
    ordered = keys[order]
    wrong = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(wrong):
        high = packed & ~low
        mixed = np.flatnonzero(np.isin(high, high[wrong]))
        order[mixed] = order[mixed][np.argsort(ordered[mixed], kind="stable")]
        ordered = keys[order]
    del packed
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted 64-bit keys at the bounds of equal ranges; empty ranges are left out."""
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield k, slice(a, b)


def requests(block: int, ranges: int, keys: np.ndarray, *arrays: np.ndarray) -> Iterator[dict]:
    """Rows that carry a block's distinct sorted keys, and values for each, to the tasks of their ranges."""
    for k, part in by_range(keys, ranges):
        yield {"block": block, "range": k, "body": dump_sorted(keys[part], *(a[part] for a in arrays))}


def answer(asked: DataFrame, decide: Callable[..., Iterable[np.ndarray]], summary: Callable[..., np.ndarray] | None = None) -> DataFrame:
    """Bring the keys of each range together and answer every block.

    ``decide(keys, group, blocks, *arrays)`` sees entries in key order, all those of a key at once:
    the keys, numbers of the groups of equal keys, the blocks and their values. It
    returns arrays with an entry for each; each block gets its own back in the order
    of its keys. ``summary``, if given, makes an array of integers from the same
    arguments; these arrays are returned in rows of block -1, to be added up.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        loaded = [load_sorted(body) for body in rows["body"]]
        names, key_range = rows["block"].to_numpy(), rows["range"][0]
        back, out = [[] for _ in loaded], []
        # a part of the range's keys at a time: the working arrays take several times the room of the entries
        low, high = min(int(x[0][0]) for x in loaded), max(int(x[0][-1]) for x in loaded)
        parts = sum(len(x[0]) for x in loaded) // PART_ENTRIES + 1
        edges = np.array([low + (high - low) * i // parts for i in range(1, parts)], dtype=np.uint64)
        cuts = np.array([[0, *np.searchsorted(x[0], edges), len(x[0])] for x in loaded])
        for start, end in zip(cuts.T, cuts.T[1:]):
            sizes = end - start
            if not sizes.any():
                continue
            keys, *arrays = (np.concatenate(x) for x in zip(*([a[i:j] for a in x] for x, i, j in zip(loaded, start, end))))
            order = np.argsort(keys, kind="stable")  # sorted runs, so this merges them
            keys, blocks = keys[order], np.repeat(names, sizes)[order]
            group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
            arrays = [a[order] for a in arrays]
            decided = []
            for a in decide(keys, group, blocks, *arrays):
                decided.append(np.empty_like(a))
                decided[-1][order] = a
            for own, n, e in zip(back, sizes, np.cumsum(sizes)):
                own.append([a[e - n : e] for a in decided])
            if summary:
                out.append((-1, key_range, dump(summary(keys, group, blocks, *arrays))))
        out += [(b, key_range, dump(*map(np.concatenate, zip(*own)))) for b, own in zip(names, back)]
        return pd.DataFrame(out, columns=["block", "range", "body"])

    return asked.groupBy("range").applyInPandas(run, REQUEST)


@contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each step at its end, for steps whose results are checkpointed."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def answers_in_order(answered: pd.DataFrame, kinds: str) -> list[np.ndarray]:
    """A block's answers, for all of its keys in order; ``kinds`` has the type code of each array."""
    parts = [load(body) for body in answered.sort_values("range")["body"]]
    return [np.concatenate([np.zeros(0, dtype=k), *(p[i] for p in parts)]) for i, k in enumerate(kinds)]
