"""Past sales as they were known on the morning of each day.

Reports arrive late and get corrected, so what a forecast could see differs from the
settled history. Each store-day's reports become versions, each valid from the first
morning after it was made until the next version. A store has at most a few versions
for each calendar day, so one task goes through a whole store in order of mornings.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.settle import latest_per_key, valid_reports

KNOWN_SALES = (
    "Store bigint, Date date, Sales bigint, last_known_date date, "
    "lag1 double, lag7 double, rolling_3 double, rolling_7 double"
)


def report_versions(reports: DataFrame) -> DataFrame:
    """Each store-day's figures with the mornings ``known_from`` and ``known_until`` (exclusive).

    Only the last report before a morning counts, so a day's many snapshots combine before the shuffle.
    The settled version has no ``known_until``. A report without a time is never known, but
    settles a day that has no other.
    """
    made = F.when(F.col("ReportedAt").isNotNull(), F.date_add(F.greatest(F.to_date("ReportedAt"), "Date"), 1))
    rows = valid_reports(reports).select("Store", "Date", "Sales", "Customers", "ReportedAt", "ReportId", made.alias("known_from"))
    later = Window.partitionBy("Store", "Date").orderBy("known_from")
    return latest_per_key(rows, ["Store", "Date", "known_from"]).withColumn("known_until", F.lead("known_from").over(later))


def known_sales_features(versions: DataFrame) -> DataFrame:
    """Lags and rolling means of every settled store-day, from the versions known that morning.

    ``versions`` are those of `report_versions` that cleaning left, so their sales are never null.
    """
    needed = versions.select("Store", "Date", "Sales", "known_from", "known_until")
    return needed.groupBy("Store").applyInPandas(_features_of_store, KNOWN_SALES)


def _features_of_store(rows: pd.DataFrame) -> pd.DataFrame:
    learnt = rows[rows["known_from"].notna()]
    # on one morning, versions are withdrawn before others take their place
    events = [(until, 0, day, 0) for day, until in zip(learnt["Date"], learnt["known_until"]) if pd.notna(until)]
    events += zip(learnt["known_from"], [1] * len(learnt), learnt["Date"], learnt["Sales"])
    events.sort(reverse=True)
    settled = rows[rows["known_until"].isna()].sort_values("Date")
    days, sales, out = [], {}, []
    for morning in settled["Date"]:
        while events and events[-1][0] <= morning:
            _, added, day, sold = events.pop()
            if added:
                insort(days, day)
                sales[day] = sold
            else:
                del days[bisect_left(days, day)]
        last = [float(sales[d]) for d in reversed(days[-7:])]
        mean = lambda x: sum(x) / len(x) if x else None
        out.append((days[-1] if days else None, last[0] if last else None, last[6] if len(last) > 6 else None, mean(last[:3]), mean(last)))
    features = pd.DataFrame(out, columns=["last_known_date", "lag1", "lag7", "rolling_3", "rolling_7"], index=settled.index)
    return pd.concat([settled[["Store", "Date", "Sales"]], features], axis=1)
