"""Declared schemas of the three input tables.

Readers cast by column name to these types rather than trusting the file, so a
reordered or differently typed export cannot silently swap columns.
"""

from pyspark.sql import types as T

DAILY_REPORTS = T.StructType(
    [
        T.StructField("ReportId", T.LongType()),
        T.StructField("Store", T.LongType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Sales", T.LongType()),
        T.StructField("Customers", T.LongType()),
        T.StructField("Open", T.IntegerType()),
        T.StructField("Promo", T.IntegerType()),
        T.StructField("StateHoliday", T.StringType()),
        T.StructField("SchoolHoliday", T.IntegerType()),
        T.StructField("ReportedAt", T.TimestampNTZType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("StoreType", T.StringType()),
        T.StructField("Assortment", T.StringType()),
        T.StructField("CompetitionDistance", T.DoubleType()),
        T.StructField("CompetitionOpenSinceMonth", T.IntegerType()),
        T.StructField("CompetitionOpenSinceYear", T.IntegerType()),
        T.StructField("Promo2", T.IntegerType()),
        T.StructField("Promo2SinceWeek", T.IntegerType()),
        T.StructField("Promo2SinceYear", T.IntegerType()),
        T.StructField("PromoInterval", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Store", T.LongType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.IntegerType()),
        T.StructField("Promo", T.IntegerType()),
        T.StructField("StateHoliday", T.StringType()),
        T.StructField("SchoolHoliday", T.IntegerType()),
    ]
)

def _fields(spec: str) -> list[T.StructField]:
    kinds = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(T.StructField(name, kinds[kind]))
    return out


# Ready-made model input rows, as exported for scoring outside the pipeline.
FEATURES = T.StructType(
    _fields(
        "Store int, DayOfWeek int, Open int, Promo int, SchoolHoliday int, Promo2 int, Year int, Month int,"
        " WeekOfYear int, Promo2SinceWeek int, Promo2SinceYear int, StateHoliday string, PromoInterval string,"
        " StoreType string, Assortment string, CompetitionDistance double, competition_open double,"
        " PromoOpen double, lag1 double, lag7 double, rolling_3 double, rolling_7 double, diff1 double,"
        " diff7 double"
    )
)

STORE_COLUMNS = [f.name for f in STORES.fields if f.name != "Store"]

TABLE_SCHEMAS = {
    "daily_reports": DAILY_REPORTS,
    "stores": STORES,
    "forecast_requests": FORECAST_REQUESTS,
}
