"""Every job by name: ``JOBS[name](spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the usage tables as ``<table>.parquet``; the raw
table may be ``usage_raw.csv`` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadline.plans import feed, planning, raw, series, typed
from loadline.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "read_raw_usage": raw.read_raw_usage_job,
    "parse_dates": raw.parse_dates,
    "drop_invalid_dates": raw.drop_invalid_date_rows,
    "coerce_numeric": raw.coerce_numeric,
    "null_profile_raw": raw.null_profile_raw,
    "preview_raw": raw.preview_raw,
    "clean_usage": raw.clean_usage,
    "write_clean_usage": raw.write_clean_usage,
    "reload_clean_usage": raw.reload_clean_usage,
    "cleaning_report": raw.cleaning_report,
    "table_shape": raw.table_shape,
    "audit_usage": raw.audit_usage,
    "featurize_usage": raw.featurize_usage,
    "prepare_usage": raw.prepare_usage,
    "preview_features": raw.preview_features,
    "filled_demand_rolling": raw.filled_demand_rolling,
    "clean_csv_usage": raw.clean_csv_usage,
    "quarantine_usage": raw.quarantine_usage,
    "daily_usage_panel": series.daily_usage_panel,
    "monthly_capacity_report": series.monthly_capacity_report,
    "backtest_demand_forecast": series.backtest_demand_forecast,
    "unusual_demand": series.unusual_demand,
    "forecast_demand": planning.forecast_demand,
    "forecast_all_levels": planning.forecast_all_levels,
    "optimize_capacity": planning.optimize_capacity,
    "drop_exact_duplicates": typed.drop_exact_duplicates,
    "series_medians": typed.series_medians,
    "approx_series_medians": typed.approx_series_medians,
    "impute_group_median": typed.impute_group_median,
    "impute_median_keep_unkeyed": typed.impute_median_keep_unkeyed,
    "fill_capacity": typed.fill_capacity,
    "fill_cost": typed.fill_cost,
    "replace_over_limit": typed.replace_over_limit,
    "clip_availability": typed.clip_availability,
    "repair_availability": typed.repair_availability,
    "iqr_fences": typed.iqr_fences,
    "approx_iqr_fences": typed.approx_iqr_fences,
    "winsorize_iqr": typed.winsorize_iqr,
    "winsorize_train_fences": typed.winsorize_train_fences,
    "sort_series": typed.sort_series,
    "null_profile": typed.null_profile,
    "describe_distribution": typed.describe_distribution,
    "approx_describe_distribution": typed.approx_describe_distribution,
    "describe_by_series": typed.describe_by_series,
    "date_steps": typed.date_steps,
    "series_with_gaps": typed.series_with_gaps,
    "gap_steps": typed.gap_steps,
    "calendar_features": typed.calendar_features,
    "lag_1": typed.lag_1,
    "lag_7": typed.lag_7,
    "rolling_mean_7": typed.rolling_mean_7,
    "rolling_mean_7_prior": typed.rolling_mean_7_prior,
    "date_quantile": typed.date_quantile,
    "approx_split_cutoff": typed.approx_split_cutoff,
    "time_split": typed.time_split,
    "train_rows": typed.train_rows,
    "test_rows": typed.test_rows,
    "featurize_typed_usage": typed.featurize_typed_usage,
    "drop_warmup_rows": typed.drop_warmup_rows,
    "audit_typed_usage": typed.audit_typed_usage,
    "clean_typed_usage": typed.clean_typed_usage,
    "dedup_feed_redeliveries": feed.dedup_feed_redeliveries,
    "clean_feed_usage": feed.clean_feed_usage,
    "latest_usage": feed.latest_usage,
    "features_as_known": feed.features_as_known,
    "stream_dedup_feed": streaming.stream_dedup_feed,
    "stream_clean_feed": streaming.stream_clean_feed,
    "upsert_latest_usage": streaming.upsert_latest_usage,
    "stream_history_features": streaming.stream_history_features,
    "stream_series_gaps": streaming.stream_series_gaps,
    "stream_null_profile": streaming.stream_null_profile,
    "incremental_clean_usage": streaming.incremental_clean_usage,
}
