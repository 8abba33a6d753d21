"""Where jobs write their tables, and versioned runs of splits and models.

All outputs live under one shared root: the session setting
``spark.shelfcast.warehouse`` if given, otherwise ``<spark.checkpoint.dir>/shelfcast``.
On a cluster that folder is shared storage every executor can reach, never a
machine-local temporary folder. File listing goes through the Hadoop
FileSystem of the session, so the same code runs on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import math
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: A lookup table is sent to every task up to this size; beyond it, joins shuffle both sides.
BROADCAST_BYTES = 32 << 20
#: Rows that one task should hold at most when it groups or sorts a table.
ROWS_PER_TASK = 2_000_000
WAREHOUSE_KEY = "spark.shelfcast.warehouse"
COMPLETE_MARKER = "_COMPLETE"
LAYOUT_VERSION = "layout1"
_VERSION_RE = re.compile(r"^[0-9]{8}T[0-9]{6}_[0-9]{6}$")


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            f"set {WAREHOUSE_KEY} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return ckpt.rstrip("/") + "/shelfcast"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs over one input folder, so runs over different inputs never mix.

    The layout version keeps tables and stream checkpoints written by an
    older layout from being read or resumed by newer code.
    """
    clean = data_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:8]
    return f"{warehouse_root(spark)}/{LAYOUT_VERSION}/{tail}-{digest}"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/tables/{name}"


def runs_location(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/runs"


def new_version() -> str:
    """A sortable version name from the current UTC time, to the microsecond."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S_%f")


def materialize(df):
    """Compute ``df`` once into the session's reliable checkpoint folder and cut its lineage.

    Jobs that scan the same derived rows several times (a cutoff, then the
    split) read the checkpoint instead of recomputing the plan, and a lost
    executor cannot force a recomputation from the raw feed.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        ckpt = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        sc.setCheckpointDir(ckpt)
    return df.checkpoint(eager=True)


def in_smaller_parts(df, rows_per_task: int | None = None, in_order: bool = False):
    """``df``, its rows dealt evenly over more tasks if it has more than ``rows_per_task`` (`ROWS_PER_TASK`).

    A file split may hold any number of rows, and a task that groups or sorts them keeps them in
    memory. ``in_order`` keeps the order of the rows within each part, so that it is the same in each run.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    rows = df.count()
    if rows <= rows_per_task:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # equal parts in a multiple of the cores leave no core waiting for a last one
    parts = cores * math.ceil(max(rows / rows_per_task, df.rdd.getNumPartitions()) / cores)
    dealt = df.withColumn("_nth", F.monotonically_increasing_id()).repartition(parts, "_nth")
    return (dealt.sortWithinPartitions("_nth") if in_order else dealt).drop("_nth")


def broadcast_if_small(df):
    """``df`` of numbers and texts, computed once, and marked for broadcast if its measured size allows it."""
    df = materialize(df)
    width = [F.coalesce(F.octet_length(c), F.lit(0)) if kind == "string" else F.lit(0) for c, kind in df.dtypes]
    size = df.agg(F.sum(sum(width, F.lit(16 * len(width))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


class FileSystem:
    """A few Hadoop FileSystem calls through the session's JVM."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def has_data(self, path: str) -> bool:
        """Whether a table was written here that has a data file, success marker or not."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return False
        files = fs.listFiles(p, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Remove a folder this process created in the same run (staging data only)."""
        fs, p = self._path(path)
        fs.delete(p, True)


class RunStore:
    """Versioned runs: a split and a model saved under one sortable version.

    A run folder holds ``split/``, ``model/``, ``run.json`` and, written last,
    the ``_COMPLETE`` marker. Readers only see complete runs, and the latest
    run is the greatest complete version name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def path(self, version: str, part: str = "") -> str:
        base = f"{self.root}/{version}"
        return f"{base}/{part}" if part else base

    def versions(self, complete_only: bool = True) -> list[str]:
        names = sorted(v for v in self.fs.list_dirs(self.root) if _VERSION_RE.match(v))
        if complete_only:
            names = [v for v in names if self.fs.exists(self.path(v, COMPLETE_MARKER))]
        return names

    def latest(self, require: str | None = None, kind: str | None = None) -> str:
        """Greatest complete version, optionally one that holds ``require`` and is of this kind; raise if none."""
        for v in reversed(self.versions()):
            if (require is None or self.fs.exists(self.path(v, require))) and (
                kind is None or self.read_meta(v).get("kind") == kind
            ):
                return v
        raise FileNotFoundError(f"no complete saved run under {self.root}")

    def write_meta(self, version: str, meta: dict) -> None:
        self.fs.write_text(self.path(version, "run.json"), json.dumps(meta, sort_keys=True))

    def read_meta(self, version: str) -> dict:
        path = self.path(version, "run.json")
        if not self.fs.exists(path):
            return {}
        return json.loads(self.fs.read_text(path))

    def mark_complete(self, version: str) -> None:
        self.fs.write_text(self.path(version, COMPLETE_MARKER), version)
