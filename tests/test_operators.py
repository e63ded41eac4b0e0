"""Edge cases of single operators, on small frames built here."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loadline.columns import MISSING_TOKENS, USAGE_COLUMNS
from loadline.operators import bounds, clean, impute, split
from loadline.sources import read_raw_usage, read_usage_typed

TYPED = "date timestamp_ntz, region string, service_type string, demand_units double, capacity_allocated double, cost_usd double, availability double, market_demand_index double, gdp_growth double, customer_growth_rate double, industry_mix_index double"


def typed_rows(spark, rows):
    """Rows of (date, region, service, demand[, capacity, cost, availability]) padded with nulls."""
    full = [tuple(r) + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, TYPED)


def day(i, hours=0):
    return datetime(2024, 1, 1) + timedelta(days=i, hours=hours)


def test_missing_tokens_exact_and_header_by_name(spark, tmp_path):
    # A made-up file for the test: every missing token, a reversed header and an extra column.
    header = ["extra"] + list(reversed(USAGE_COLUMNS))
    lines = [",".join(header)]
    for tok in MISSING_TOKENS:
        lines.append(",".join(["x"] + [f'"{tok}"' if tok == "" else tok] * 11))
    lines.append(",".join(["y"] + [" NA"] + ["na"] + ["Unknown"] * 9))
    (tmp_path / "raw.csv").write_text("\n".join(lines) + "\n")
    df = read_raw_usage(spark, str(tmp_path / "raw.csv"), fmt="csv")
    assert df.columns == list(USAGE_COLUMNS) + ["extra"]
    rows = df.collect()
    for r in rows[: len(MISSING_TOKENS)]:
        assert all(r[c] is None for c in USAGE_COLUMNS) and r.extra == "x"
    last = rows[-1]
    # columns were written in reverse order, so industry_mix_index holds ' NA'
    assert last.industry_mix_index == " NA" and last.customer_growth_rate == "na" and last.date == "Unknown"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05", datetime(2024, 1, 5)),
        ("2024-1-5", datetime(2024, 1, 5)),
        ("2024-01-05 10:00:00", datetime(2024, 1, 5, 10)),
        ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2024-02-30", None),
        ("2023-02-29", None),
        ("2024-13-01", None),
        ("2024-00-10", None),
        ("01/05/2024", None),
        ("2024-01-05T00:00:00", None),
        ("2024/01/05", None),
        (" 2024-01-05", None),
        ("2024-01-05 ", None),
        ("2024-01-05 24:00:00", None),
        ("2024-01-05 10:00:60", None),
        ("2024-01-05 10:00", None),
        ("junk", None),
        (None, None),
    ],
)
def test_parse_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "date string")
    assert clean.parse_dates(df).first().date == expected


def test_parse_dates_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "date string")
        assert clean.parse_dates(df).first().date == datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Made-up junk spellings for the test.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12.0), ("-0.5", -0.5), ("1234.0", 1234.0), ("1.2e3", 1200.0), ("+3", 3.0), ("12.", 12.0), (".5", 0.5),
        ("err", None), ("12,40", None), ("$12", None), ("1.2.3", None), ("0x", None), ("0x1p3", None), ("12d", None),
        ("Infinity", None), ("NaN", None), (" 12", None), ("#VALUE!", None), ("9" * 4000 + "x", None), (None, None),
    ],
)
def test_coerce_numeric(spark, text, expected):
    df = spark.createDataFrame([(text,)], "demand_units string")
    assert clean.coerce_numeric(df, ["demand_units"]).first().demand_units == expected


def test_nan_in_typed_input_is_null(spark, tmp_path):
    df = typed_rows(spark, [(day(0), "r", "Compute", float("nan"), 1.0, 2.0, float("nan"))])
    df.write.parquet(str(tmp_path / "t.parquet"))
    got = bounds.repair_availability(read_usage_typed(spark, str(tmp_path / "t.parquet"))).first()
    assert got.availability is None and got.demand_units is None


def test_availability_repair(spark):
    vals = [100.5, 100.0, 99.5, 98.0, 0.0, None, 101.0]
    df = typed_rows(spark, [(day(0), "r", "s", 1.0, 1.0, 1.0, v) for v in vals])
    rep = [r.availability for r in bounds.repair_availability(df).collect()]
    assert rep == [99.99, 100.0, 99.5, 99.0, 99.0, None, 99.99]
    over = [r.availability for r in bounds.replace_over_limit(df).collect()]
    assert over == [99.99, 100.0, 99.5, 98.0, 0.0, None, 99.99]
    clip = [r.availability for r in bounds.clip_range(df, "availability", 99.0, 100.0).collect()]
    assert clip == [100.0, 100.0, 99.5, 99.0, 99.0, None, 100.0]


def test_fences_flat_and_empty(spark):
    df = typed_rows(spark, [(day(i), "r", "s", v, None) for i, v in enumerate([5.0, 5.0, 5.0, 5.0, 100.0])])
    f = {r.column_name: r for r in bounds.iqr_fences(df).collect()}
    assert (f["demand_units"].iqr, f["demand_units"].lower, f["demand_units"].upper) == (0.0, 5.0, 5.0)
    assert f["capacity_allocated"].q1 is None and f["capacity_allocated"].upper is None
    out = bounds.winsorize_iqr(df).collect()
    assert [r.demand_units for r in out] == [5.0] * 5
    assert [r.capacity_allocated for r in out] == [None] * 5


def test_cost_price_is_case_sensitive(spark):
    df = typed_rows(spark, [(day(0), "r", s, 100.0, None, None) for s in ("Compute", "compute", "Compute ", None, "Storage")])
    costs = [r.cost_usd for r in impute.fill_cost(df).collect()]
    assert costs == pytest.approx([8.5, 2.2, 2.2, 2.2, 2.2])


def test_median_fill_and_unkeyed_rows(spark):
    rows = [(day(0), "r", "s", 1.0), (day(1), "r", "s", None), (day(2), "r", "s", 4.0), (day(3), None, "s", 9.0), (day(4), "r", None, None)]
    df = typed_rows(spark, rows)
    assert [r.demand_units for r in impute.impute_group_median(df).collect()] == [1.0, 2.5, 4.0, None, None]
    assert [r.demand_units for r in impute.impute_group_median(df, keep_unkeyed=True).collect()] == [1.0, 2.5, 4.0, 9.0, None]


def test_split_all_on_one_date_is_all_train(spark):
    df = typed_rows(spark, [(day(3), "r", "s", float(i)) for i in range(5)])
    labels = {r.split for r in split.time_split(df).collect()}
    assert labels == {"train"}


def test_cutoff_interpolates_within_a_day(spark):
    df = typed_rows(spark, [(day(i), "r", "s", 1.0) for i in range(14)])
    assert split.date_quantile(df).first().cutoff == day(10) + timedelta(hours=9, minutes=36)


def test_exact_duplicates_compare_nulls_equal_and_text_exactly(spark):
    rows = [(day(0), "r", "s", None), (day(0), "r", "s", None), (day(0), "r ", "s", None), (day(0), "R", "s", None)]
    assert clean.drop_exact_duplicates(typed_rows(spark, rows)).count() == 3


def test_decimal_check_equals_the_decimal_grammar(spark):
    import random
    import re

    from loadline.functions.text import DECIMAL_PATTERN, is_decimal_text

    rng = random.Random(3)
    alphabet = "0123456789.eE+- dxf"
    texts = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 7))) for _ in range(4000)}
    texts |= {"1e5", "-.5e-3", "12.", ".5", "+3", "1E+05", "1e", "e5", ".", "+-1", "1.2.3", "0x1p3", "1d", " 1", "1 "}
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "t string")
    got = {r.t: r.ok for r in df.select("t", is_decimal_text(F.col("t")).alias("ok")).collect()}
    for t, ok in got.items():
        assert ok == bool(re.fullmatch(DECIMAL_PATTERN.strip("^$"), t)), t
