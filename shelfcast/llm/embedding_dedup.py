"""Near-duplicate vectors by cosine similarity.

Random hyperplanes cut space, and the sides on which a vector lies make its code. Vectors
that are close have equal codes in at least one of several tables, but for a chance of one
in a million at the threshold. Vectors of equal code are compared exactly, as one matrix product
in double precision. Equal vectors are compared once, and a bucket that is
too large for one task is cut into blocks whose pairs are separate tasks. Tasks return a number of
links and a local component for each vector, never the pairs, and a distributed
component search joins these.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

#: Vectors that share a code on average, and that one task compares with each other at most.
BUCKET, BLOCK = 1000, 2000
MISSED = 1e-6


def tables_and_bits(count: int, threshold: float) -> tuple[int, int]:
    """Code length for buckets of about `BUCKET` vectors, and tables enough to miss one link in a million."""
    bits = max(2, min(30, round(log2(max(count, 1) / BUCKET)) if count > BUCKET else 2))
    together = (1 - acos(threshold) / pi) ** bits
    return ceil(log(MISSED) / log(1 - together)), bits


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Links and local components of the vectors of one bucket, or of two blocks of it."""
    part, table = rows["part"].to_numpy(), rows["table"][0].as_py()
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    ids, weight = rows["vec_id"].to_numpy(), rows["weight"].to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors = _unit(rows["vector"].to_pylist())
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), dtype=np.int32).reshape(len(ids), -1)
    a, b = order[part[order] == low], order[part[order] == high]
    i, j = np.nonzero(vectors[a] @ vectors[b].T >= threshold)
    i, j = a[i], b[j]
    if low == high:
        upper = ids[i] < ids[j]
        i, j = i[upper], j[upper]
    fresh = np.ones(len(i), dtype=bool)
    for t in range(table):  # counted in the first table where the two meet
        fresh &= codes[i, t] != codes[j, t]
    links = np.bincount(i[fresh], weights=weight[j[fresh]], minlength=len(ids)) + np.bincount(j[fresh], weights=weight[i[fresh]], minlength=len(ids))
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
    linked = np.unique(np.concatenate([i, j]))
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "label": label[linked]})


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """For each row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row that has it.
    Vectors that are null, empty or zero, hold null or non-finite components, or have no id link
    with nothing and are kept; so do vectors of different lengths with each other. Rows that share
    an id are one node whose links add up. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = materialize(rows.withColumn("sound", F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False))))
    classes = materialize(rows.where("sound").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")))
    tables, bits = tables_and_bits(classes.count(), threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                x = some["vector"].flatten().to_numpy().reshape(-1, size)
                planes = np.random.default_rng([int(size), 20]).standard_normal((size, tables * bits))
                sides = (x @ planes > 0).reshape(len(x), tables, bits)
                codes = (sides @ (1 << np.arange(bits))).astype(np.int32)
                shared = [some["vec_id"], some["weight"], pa.array([v.tobytes() for v in x]), pa.array([c.tobytes() for c in codes])]
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([*shared, pa.array(np.full(len(x), size, np.int32)), pa.array(np.full(len(x), t, np.int32)), pa.array(np.ascontiguousarray(codes[:, t]))], names=names)

    schema = "vec_id long, weight long, vector binary, codes binary, size int, table int, code int"
    names = [part.split()[0] for part in schema.split(", ")]
    bucket = ["size", "table", "code"]
    coded = classes.mapInArrow(encode, schema)
    large = materialize(coded.groupBy(bucket).count().where(f"count > {BLOCK}").select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    if large.head(1):
        coded = coded.join(large, bucket, "left")
    else:
        coded = coded.withColumn("parts", F.lit(1))
    parts = F.coalesce("parts", F.lit(1))
    cut = coded.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    units = cut.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")
    compared = units.groupBy(*bucket, "low", "high").applyInArrow(lambda t: _compare(t, threshold), "vec_id long, links long, label long")
    found = materialize(compared.groupBy("vec_id", "label").agg(F.sum("links").alias("links")))

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    groups = classes.join(links, "vec_id", "left").join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    groups = groups.select("vector", F.lit(True).alias("sound"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    joined = rows.join(groups, ["vector", "sound"], "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", (F.col("component_id").eqNullSafe(F.col("vec_id"))).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, whatever their labels."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
