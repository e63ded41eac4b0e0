"""Column names, schemas and the fixed constants of the usage data model.

A *series* is one ``(region, service_type)`` pair ordered by ``date``. The
eleven columns below are the raw daily usage file; the cleaned table keeps the
same names with ``date`` as a zone-less timestamp and the eight measures as
doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "date"
REGION = "region"
SERVICE = "service_type"
DEMAND = "demand_units"
CAPACITY = "capacity_allocated"
COST = "cost_usd"
AVAILABILITY = "availability"

#: The series key.
SERIES_KEYS = (REGION, SERVICE)

#: The eight measure and indicator columns, in file order.
MEASURES = (
    DEMAND,
    CAPACITY,
    COST,
    AVAILABILITY,
    "market_demand_index",
    "gdp_growth",
    "customer_growth_rate",
    "industry_mix_index",
)

#: The eleven columns of the usage file, in file order.
USAGE_COLUMNS = (DATE, REGION, SERVICE) + MEASURES

#: Order of rows that tie on series and date: the measures, ascending, nulls last.
TIEBREAK = MEASURES

#: Calendar, history and split columns added by the feature job.
CALENDAR_COLUMNS = ("year", "month", "day", "day_of_week", "quarter")
HISTORY_COLUMNS = ("lag_1", "lag_7", "rolling_mean_7")

#: Values a headered text file uses for "missing": the empty string and these
#: eighteen tokens, matched exactly against the whole value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

#: Unit prices used to fill a missing cost: Compute is priced on its own,
#: every other service (any other spelling included) at the default price.
COMPUTE_SERVICE = "Compute"
COMPUTE_PRICE = 0.085
DEFAULT_PRICE = 0.022

#: Missing capacity is filled as this multiple of demand.
CAPACITY_RATIO = 1.25

#: Availability above this limit is a reporting error and is replaced ...
AVAILABILITY_LIMIT = 100.0
#: ... by this value, before everything is clamped to [99, 100].
AVAILABILITY_REPLACEMENT = 99.99
AVAILABILITY_RANGE = (99.0, 100.0)

#: Tukey fence multiplier for the IQR clip.
IQR_K = 1.5

#: Quantile of the reading dates that separates train from test.
SPLIT_QUANTILE = 0.8

#: Layouts of a reading's date in the usage tables, and those that files may use besides.
DATE_LAYOUTS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss")
FILE_DATE_LAYOUTS = (*DATE_LAYOUTS, "MM/dd/yyyy", "yyyy-MM-dd'T'HH:mm:ss")

#: Text layout of timestamps in the written clean table.
CLEAN_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in USAGE_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [T.StructField(DATE, T.TimestampNTZType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in SERIES_KEYS]
    + [T.StructField(c, T.DoubleType(), True) for c in MEASURES]
)

FEED_META_COLUMNS = ("delivery_id", "record_id", "batch_id", "arrived_at")

FEED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in USAGE_COLUMNS]
)
