"""A sixteen-line raw file whose cleaned rows and features were worked out by hand.

It holds one exact copy, one unparseable date, a copy spelled differently
(``120`` and ``120.0``), a junk cost, a missing token in demand, a region
spelled ``NA`` (a missing token), an outlier, and a series with a gap.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from loadline.operators.bounds import iqr_fences
from loadline.operators.impute import series_medians
from loadline.operators.split import date_quantile
from loadline.plans.pipelines import audit_report, clean_raw, featurize
from loadline.operators.ordering import sort_series_order
from loadline.sources import read_clean_csv, read_raw_usage, write_clean_csv

# Made-up rows for the test, dirt included on purpose.
RAW = """date,region,service_type,demand_units,capacity_allocated,cost_usd,availability,market_demand_index,gdp_growth,customer_growth_rate,industry_mix_index
2024-01-09,east,Compute,160,200,13.6,99.9,100,2.5,0.05,0.5
2024-01-01,east,Compute,100,130,8.5,99.9,100,2.5,0.05,0.5
2024-01-02,east,Compute,110,,9.35,100.5,100,2.5,0.05,0.5
2024-01-03,east,Compute,,,,98.0,100,2.5,0.05,0.5
2024-01-04,east,Compute,120,150,10.2,100.0,100,2.5,0.05,0.5
2024-01-04,east,Compute,120.0,150,10.2,100.0,100,2.5,0.05,0.5
2024-01-05,east,Compute,130,160,11.05,,100,2.5,0.05,0.5
2024-01-06,east,Compute,1000,,,99.5,100,2.5,0.05,0.5
2024-01-07,east,Compute,140,170,oops,99.7,100,2.5,0.05,0.5
2024-01-08,east,Compute,150,190,12.75,99.8,100,2.5,0.05,0.5
2024-01-01,west,Storage,80,100,,99.9,100,2.5,0.05,0.5
2024-01-02,west,Storage,90,110,1.98,99.9,100,unknown,0.05,0.5
2024-01-05,west,Storage,N/A,120,1.87,99.9,100,2.5,0.05,0.5
not-a-date,west,Storage,95,115,2.09,99.9,100,2.5,0.05,0.5
2024-01-03,NA,Compute,500,140,,99.9,100,2.5,0.05,0.5
2024-01-01,west,Network,,,,99.9,100,2.5,0.05,0.5
"""

N = None
# date, region, service, demand, capacity, cost, availability, lag_1, lag_7, rolling_mean_7, split
EXPECTED = [
    ("2024-01-01", "east", "Compute", 100, 130, 8.5, 99.9, N, N, N, "train"),
    ("2024-01-02", "east", "Compute", 110, 137.5, 9.35, 99.99, 100, N, N, "train"),
    ("2024-01-03", "east", "Compute", 135, 168.75, 11.475, 99, 110, N, N, "train"),
    ("2024-01-04", "east", "Compute", 120, 150, 10.2, 100, 135, N, N, "train"),
    ("2024-01-05", "east", "Compute", 130, 160, 11.05, N, 120, N, N, "train"),
    ("2024-01-06", "east", "Compute", 210, 230, 85, 99.5, 130, N, N, "train"),
    ("2024-01-07", "east", "Compute", 140, 170, N, 99.7, 210, N, 135, "test"),
    ("2024-01-08", "east", "Compute", 150, 190, 12.75, 99.8, 140, 100, 142.142857142857, "test"),
    ("2024-01-09", "east", "Compute", 160, 200, 13.6, 99.9, 150, 110, 149.285714285714, "test"),
    ("2024-01-01", "west", "Network", N, N, N, 99.9, N, N, N, "train"),
    ("2024-01-01", "west", "Storage", 80, 100, 1.76, 99.9, N, N, N, "train"),
    ("2024-01-02", "west", "Storage", 90, 110, 1.98, 99.9, 80, N, N, "train"),
    ("2024-01-05", "west", "Storage", 85, 120, 1.87, 99.9, 90, N, N, "train"),
    ("2024-01-03", N, "Compute", N, 140, N, 99.9, N, N, N, "train"),
]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-6


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "raw.csv").write_text(RAW)
    raw = read_raw_usage(spark, str(folder / "raw.csv"), fmt="csv")
    stages = clean_raw(raw, stage_dir=str(folder / "stage"))
    write_clean_csv(stages.table, str(folder / "clean"), sort_series_order())
    clean = read_clean_csv(spark, str(folder / "clean"))
    return raw, stages, clean


def test_clean_rows_features_and_split(golden):
    _, _, clean = golden
    rows = featurize(clean).orderBy(*sort_series_order()).collect()
    assert len(rows) == len(EXPECTED)
    for row, exp in zip(rows, EXPECTED):
        got = (
            row.date.strftime("%Y-%m-%d"), row.region, row.service_type, row.demand_units, row.capacity_allocated,
            row.cost_usd, row.availability, row.lag_1, row.lag_7, row.rolling_mean_7, row.split,
        )
        assert got[:3] == exp[:3]
        assert got[10] == exp[10], (got, exp)
        for g, e in zip(got[3:10], exp[3:10]):
            assert close(g, e), (got, exp)
    assert sum(r.is_complete for r in rows) == 2


def test_cleaning_counts(golden):
    _, stages, _ = golden
    report = stages.report.first().asDict()
    assert report == {"raw_rows": 16, "invalid_date_rows": 1, "duplicate_rows": 1, "clean_rows": 14}


def _pre_clip(golden):
    """The clean steps up to, but not including, the IQR clip."""
    raw, _, _ = golden
    from loadline.operators.bounds import repair_availability
    from loadline.operators.clean import UNREADABLE_COST, coerce_numeric, drop_exact_duplicates, drop_invalid_dates, parse_dates
    from loadline.operators.impute import fill_capacity, fill_cost, impute_group_median

    typed = coerce_numeric(drop_invalid_dates(parse_dates(raw)), flag_unreadable_cost=True)
    return repair_availability(fill_cost(fill_capacity(impute_group_median(drop_exact_duplicates(typed))), unreadable_col=UNREADABLE_COST))


def test_calendar_fields(golden):
    _, _, clean = golden
    rows = {r.date.strftime("%Y-%m-%d"): r for r in featurize(clean).where(F.col("region") == "east").collect()}
    assert rows["2024-01-01"].day_of_week == 0 and rows["2024-01-07"].day_of_week == 6
    assert {r.quarter for r in rows.values()} == {1}
    assert (rows["2024-01-09"].year, rows["2024-01-09"].month, rows["2024-01-09"].day) == (2024, 1, 9)


def test_audit_report_shape(golden):
    _, _, clean = golden
    report = audit_report(clean).collect()
    by = {(r.check, r.column_name, r.region, r.service_type, r.metric): r.value for r in report}
    assert by[("shape", None, None, None, "n_rows")] == 14
    assert by[("shape", None, None, None, "n_columns")] == 11
    assert by[("gaps", None, "west", "Storage", "has_gap")] == 1
    assert by[("nulls", "cost_usd", None, None, "null_count")] == 3
    assert by[("distribution", "demand_units", None, None, "p50")] == 125
