"""Jobs over the typed usage export, ``usage_typed``, taken as it stands.

Each job takes the session and the folder holding the tables and returns a
DataFrame; NaN in the measures is read as null throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.columns import CAPACITY, DEMAND, SERIES_KEYS, USAGE_COLUMNS
from loadline.functions import keyed
from loadline.operators import audit, bounds, clean, features, impute, split
from loadline.operators.ordering import sort_series_order, with_positions
from loadline.operators.quantiles import approx_quantiles
from loadline.plans.pipelines import audit_report, clean_typed, featurize
from loadline.session import table_job_dir
from loadline.sources import read_clean_csv, read_usage_typed, table_path, write_clean_csv


def typed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export with NaN read as null."""
    return read_usage_typed(spark, table_path(data_dir, "usage_typed"))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct row over all eleven columns."""
    return clean.drop_exact_duplicates(typed_usage(spark, data_dir))


def series_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median demand and value count of every keyed series."""
    return impute.series_medians(typed_usage(spark, data_dir))


def approx_series_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median demand per series from a sketch (KLL, rank error about 0.14%); exact counts."""
    df = typed_usage(spark, data_dir)
    q = approx_quantiles(df.where(keyed(SERIES_KEYS)), [DEMAND], {"median_demand": 0.5}, group_cols=SERIES_KEYS)
    return q.select(*SERIES_KEYS, F.col("n").alias("demand_count"), "median_demand")


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing demand filled with its series median; unkeyed rows lose their demand."""
    return impute.impute_group_median(typed_usage(spark, data_dir))


def impute_median_keep_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing demand filled with its series median; unkeyed rows keep theirs."""
    return impute.impute_group_median(typed_usage(spark, data_dir), keep_unkeyed=True)


def fill_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing capacity as 1.25 times the row's demand."""
    return impute.fill_capacity(typed_usage(spark, data_dir))


def fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cost as demand times the service's unit price."""
    return impute.fill_cost(typed_usage(spark, data_dir))


def replace_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability above 100 replaced by 99.99."""
    return bounds.replace_over_limit(typed_usage(spark, data_dir))


def clip_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability clamped to [99, 100]."""
    return bounds.clip_range(typed_usage(spark, data_dir), "availability", 99.0, 100.0)


def repair_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability above 100 to 99.99, then clamped to [99, 100]."""
    return bounds.repair_availability(typed_usage(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global quartiles and Tukey fences of demand and capacity."""
    return bounds.iqr_fences(typed_usage(spark, data_dir))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences from sketched quartiles (KLL, rank error about 0.14%)."""
    q = approx_quantiles(typed_usage(spark, data_dir), [DEMAND, CAPACITY], {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper")
    )


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and capacity clipped to their own IQR fences."""
    return bounds.winsorize_iqr(typed_usage(spark, data_dir))


def winsorize_train_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and capacity clipped to fences fitted on the training period only."""
    df = typed_usage(spark, data_dir)
    labelled = split.time_split(df)
    fences = bounds.iqr_fences(split.train_rows(labelled))
    return bounds.winsorize_iqr(labelled, fences=fences)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its 1-based position in series and date order."""
    return with_positions(typed_usage(spark, data_dir), sort_series_order())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-or-NaN count of every column."""
    return audit.null_profile(spark.read.parquet(table_path(data_dir, "usage_typed")), list(USAGE_COLUMNS))


def describe_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of demand and capacity."""
    return audit.describe_distribution(typed_usage(spark, data_dir))


def approx_describe_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`describe_distribution` with sketched quartiles."""
    return audit.describe_distribution(typed_usage(spark, data_dir), approximate=True)


def describe_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution summary of demand for every keyed series."""
    df = typed_usage(spark, data_dir).where(keyed(SERIES_KEYS))
    return audit.describe_distribution(df, [DEMAND], group_cols=SERIES_KEYS).drop("column_name")


def date_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each reading to the previous one of its series."""
    return audit.date_steps(typed_usage(spark, data_dir))


def series_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with some step between readings longer than one day."""
    return audit.series_with_gaps(typed_usage(spark, data_dir))


def gap_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step longer than one day, with its start and end."""
    return audit.gap_steps(typed_usage(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (Monday 0) and quarter of each reading."""
    return features.calendar_features(typed_usage(spark, data_dir))


def lag_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the previous reading in the series."""
    return features.history_features(typed_usage(spark, data_dir), lags=(1,), rolling=())


def lag_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the reading seven rows earlier in the series."""
    return features.history_features(typed_usage(spark, data_dir), lags=(7,), rolling=())


def rolling_mean_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand of the current and six previous readings, when all are present."""
    return features.history_features(
        typed_usage(spark, data_dir), lags=(), rolling=(("rolling_mean_7", 7, True),)
    )


def rolling_mean_7_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand of the seven readings before the current one."""
    return features.history_features(
        typed_usage(spark, data_dir), lags=(), rolling=(("rolling_mean_7_prior", 7, False),)
    )


def date_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated 0.8 quantile of the reading dates over all rows."""
    return split.date_quantile(typed_usage(spark, data_dir))


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.8 date quantile from a sketch (KLL, rank error about 0.14%)."""
    return split.approx_date_quantile(typed_usage(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row labelled train or test at the 0.8 date quantile."""
    return split.time_split(typed_usage(spark, data_dir))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated on or before the cutoff."""
    return split.train_rows(split.time_split(typed_usage(spark, data_dir)))


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated after the cutoff."""
    return split.test_rows(split.time_split(typed_usage(spark, data_dir)))


def featurize_typed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, history, split and completeness for every row of the export."""
    return featurize(typed_usage(spark, data_dir))


def drop_warmup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose three history features are all present."""
    return features.drop_warmup_rows(featurize(typed_usage(spark, data_dir)))


def audit_typed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing values, gap series and distributions of the export."""
    return audit_report(typed_usage(spark, data_dir))


def clean_typed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export deduplicated, imputed, filled, repaired and clipped; written and read back."""
    out_dir = table_job_dir(spark, "clean_typed_usage", data_dir)
    table = clean_typed(typed_usage(spark, data_dir))
    write_clean_csv(table, f"{out_dir}/table", sort_series_order())
    return read_clean_csv(spark, f"{out_dir}/table")
