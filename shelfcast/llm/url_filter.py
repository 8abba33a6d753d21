"""URL filter: explicit host and path rules first, a learnt verdict for the rest.

The learnt part is a logistic regression on hashed three-character sequences of host and
path, fitted on a small table of labelled URLs. Everything is a DataFrame expression or an
ML stage of Spark itself, and only the ``url`` column is read to judge a crawl.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.url_examples import labelled_urls
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import table_path

#: (verdict, host, path)
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
GRAM, FEATURES = 3, 1 << 14
#: Labelled URLs that the classifier is fitted on at most.
LABELLED_URLS = 10_000


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        out = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _grams(column: str) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(column) - (GRAM - 1), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(f"{column}:"), F.col(column).substr(i, F.lit(GRAM))))


def learn_verdicts(labelled: DataFrame) -> PipelineModel | None:
    """Fit on ``host``, ``path`` and ``label`` (1 block, 0 allow); None without both labels."""
    if labelled.select("label").distinct().count() < 2:
        return None
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(maxIter=30, regParam=0.001)
    return Pipeline(stages=[hashed, regression]).fit(_with_grams(labelled))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams("host"), _grams("path")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every page (all by default), with ``host``, ``path``, ``rule`` and ``verdict``.

    ``labelled`` has ``url`` and ``label`` (1 block, 0 allow); at most `LABELLED_URLS` of its
    distinct URLs are used, in the order of a hash. Without examples of both kinds, what no
    rule covers is allowed. Input columns with the names of results are replaced.
    """
    keep = [c for c in keep or pages.columns if c not in ("host", "path", "rule", "verdict")]
    known = labelled.select("url", "label").where("url is not null").distinct().orderBy(F.xxhash64("url"), "label").limit(LABELLED_URLS)
    model = learn_verdicts(materialize(with_host_and_path(known)))
    rows = pages.select(F.struct(*keep).alias("row"), F.col(url).alias("url"))
    judged = with_host_and_path(rows).withColumn("match", matching_rule(rules)).drop("url")
    learnt = F.lit("allow")
    if model:
        judged = model.transform(_with_grams(judged))
        learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("row.*", "host", "path", F.col("match")["rule"].alias("rule"), F.coalesce(F.col("match")["verdict"], learnt).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL: by the rules, else as learnt from `labelled_urls`."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    labelled = spark.createDataFrame(labelled_urls(), "url string, label double")
    return judge_urls(pages, RULES, labelled, keep=["page_id"])
