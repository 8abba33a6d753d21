"""Mixing text sources to target weights.

Sources share a budget of words by weight. None may be repeated more than
``max_repeats`` times; what that leaves over is shared out among the others by weight.
Within a source, every document is taken as often as the target holds the whole source,
and a reproducible part of the documents once more: those whose hash lies below a
threshold. The threshold is found without sorting. Words are summed by source and the top
ten bits of the hash, the bucket in which the budget runs out is found, and only that
bucket is refined by the next ten bits, until it holds one document. Of that document the
mix takes as many words from the beginning as are still missing.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

HASH_BITS, STEP_BITS = 60, 10
WORD = r"[^\x20\x09-\x0D]+"
#: A plan has one short row per source; up to this many are broadcast, more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: str = "doc_id", seed: int = 0) -> Column:
    """A reproducible number from 0 up to 2^60 for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 64 - HASH_BITS)


def _key(source: Column) -> Column:
    """A source's name that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sized: DataFrame, weights: tuple[float, ...], budget: float, max_repeats: int) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source of ``sized(source, size)``.

    Sources in code-point order, null last, get ``weights`` in turn, repeating. A source
    is capped at ``max_repeats`` times its size; the level at which the others share is the
    highest that any source sees when all those that cap out before it are paid.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) * budget - before) / left
    leveled = capped.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level"))
    return leveled.select(_key(F.col("source")).alias("key"), "source_size", target.alias("target"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """For each source of ``sized(source, size, draw)``: ``key``, ``source_size``, ``target``, ``repeats``, ``threshold``, ``until``, ``part``.

    Documents are taken ``repeats`` times, and once more if their draw is below
    ``threshold``. The one whose draw lies from there up to ``until`` gives its first
    ``part`` words more, so each target is met to the word. Documents with equal draws are
    taken or left together, whichever comes nearer to the target.
    """
    sized = sized.select(_key(F.col("source")).alias("key"), "source", "size", "draw")
    targets = source_targets(sized, weights, budget, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(targets.withColumn("repeats", repeats).withColumn("need", F.col("target") - F.col("repeats") * F.col("source_size")))
    # the bucket of each source in which its budget runs out, and the words still needed from it
    edge, open_docs = plan.select("key", "need", F.lit(0).cast("long").alias("bucket")), sized
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        bucket = F.shiftrightunsigned("draw", HASH_BITS - bits)
        parent = edge.select("key", "need", F.col("bucket").alias("parent"))
        inside = _with_plan(open_docs, parent).where(F.shiftright(bucket, STEP_BITS) == F.col("parent"))
        sums = inside.groupBy("key", "need", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        crossing = sums.withColumn("upto", upto).where("upto > need").groupBy("key").agg(F.min_by(F.struct("bucket", "words", "docs", (F.col("need") - F.col("upto") + F.col("words")).alias("need")), "bucket").alias("e"))
        edge = materialize(crossing.select("key", "e.*"))
        if not edge.where("docs > 1").head(1):
            break
    single = F.col("docs") == 1
    after = F.when(single, 0).otherwise((F.col("need") * 2 >= F.col("words")).cast("long"))
    bound = lambda bucket: F.shiftleft(bucket, HASH_BITS - bits)
    found = edge.select("key", bound(F.col("bucket") + after).alias("threshold"), bound(F.col("bucket") + 1).alias("until"), F.when(single, F.round("need")).otherwise(0).cast("long").alias("part"))
    return materialize(plan.drop("need").join(found, "key", "left").fillna(0))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join by source; one source may hold most rows, so the plan is broadcast once its size is checked."""
    return rows.join(F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan, "key")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs(source, draw, ...)`` with the plan of their source, ``copies`` (how often each is taken whole) and ``part`` (words more)."""
    copies = F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("long")
    cut = (F.col("draw") >= F.col("threshold")) & (F.col("draw") < F.col("until"))
    planned = _with_plan(docs.withColumn("key", _key(F.col("source"))), plan)
    return planned.withColumns({"copies": copies, "part": F.when(cut, F.col("part")).otherwise(0)})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; columns stay as they are.

    Needs ``doc_id``, ``source`` and ``text``. The one document of a source that is taken in
    part has those words, joined by one space, as its text. Documents with a null or
    empty text have no words; they follow the threshold of their source like others.
    """
    plan = mixing_plan(materialize(docs.select("source", n_words().alias("size"), draw().alias("draw"))), weights, budget, max_repeats)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", draw().alias("draw"))
    beginning = F.array_join(F.slice(F.regexp_extract_all(F.col("row")["text"], F.lit(WORD), F.lit(0)), 1, F.col("part").cast("int")), " ")
    whole = F.array_repeat(F.col("row")["text"], F.col("copies").cast("int"))
    texts = F.when(F.col("part") > 0, F.concat(whole, F.array(beginning))).otherwise(whole)
    taken = with_copies(rows, plan).select("row", F.explode(texts).alias("text"))
    return taken.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes from each document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = materialize(docs.select("doc_id", "source", n_words().alias("size"), draw().alias("draw")))
    taken = with_copies(sized, mixing_plan(sized))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies") + F.col("part")).alias("taken"))
