"""Scoring forecast requests as they arrive in a stream.

Each micro-batch of requests is validated (bad dates go to a quarantine
folder). A request's lag features depend on the requests before it in date
order, which may arrive later, so all known requests of the stores in a
micro-batch are scored again with the saved model fixed for the run, and the
latest score of each request counts. Output and quarantine are written per
micro-batch folder and overwritten on replay, so each request appears exactly
once however often the job stops and restarts, in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_valid_date_text, parse_date_text
from shelfcast.operators.features import request_features
from shelfcast.plans.common import settled
from shelfcast.sources.schemas import FORECAST_REQUESTS
from shelfcast.sources.storage import FileSystem, materialize
from shelfcast.sources.tables import read_stores, table_path
from shelfcast.streaming.feed import _run, stream_reader, stream_root

SCORE_COLUMNS = ["Id", "Store", "Date", "raw_prediction", "prediction"]


def start_scoring_stream(spark: SparkSession, data_dir: str, source: str, model, out: str, quarantine: str,
                         seen: str, checkpoint: str, files_per_batch: int | None = None):
    from shelfcast.plans.modeling import score_requests

    fs = FileSystem(spark)
    history = materialize(settled(spark, data_dir, columns=["Sales"]))
    stores = read_stores(spark, data_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = is_valid_date_text("Date")
        batch.filter(~ok).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        valid = batch.filter(ok).withColumn("Date", parse_date_text("Date"))
        valid.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        known = spark.read.parquet(seen).drop("batch").dropDuplicates(["Id"])
        touched = valid.select(F.col("Store").alias("_store")).distinct()
        feats = request_features(known.join(touched, F.col("Store").eqNullSafe(F.col("_store")), "left_semi"), history, stores)
        score_requests(model, feats).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        batch.unpersist()

    return (
        stream_reader(spark, FORECAST_REQUESTS, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    ), fs


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The score of each request from the last micro-batch that had its store."""
    latest = F.max_by(F.struct(*SCORE_COLUMNS), "batch").alias("score")
    return spark.read.parquet(out).groupBy("Id").agg(latest).select("score.*")


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the latest saved model; returns every scored request."""
    from shelfcast.plans.modeling import latest_model

    root = stream_root(spark, data_dir, "scoring")
    _, model = latest_model(spark, data_dir)
    query, _ = start_scoring_stream(
        spark, data_dir, table_path(data_dir, "forecast_requests"), model,
        f"{root}/scores", f"{root}/quarantine", f"{root}/seen", f"{root}/checkpoint",
    )
    _run(query)
    return read_scores(spark, f"{root}/scores").withColumn("Date", F.col("Date").cast("date"))
