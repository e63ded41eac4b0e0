"""The clean-table sink and reader: exact round trips and a strict date parse."""

from __future__ import annotations

from datetime import datetime

import pytest

from compare import assert_same_rows
from loadline.columns import CLEAN_SCHEMA
from loadline.operators.ordering import sort_series_order
from loadline.sources import read_clean_csv, write_clean_csv

# Made-up rows for the test; the long value imitates an error message pasted into a field.
ROWS = [
    (datetime(2024, 1, 5), "east", "Compute", 1.0, 1e7, 0.1 + 0.2, 99.99, None, -0.5, 1e-300, 123456789.123),
    (datetime(2024, 1, 5, 10, 30, 15, 123456), "west ", " Storage", None, None, None, None, 1.0, 2.0, 3.0, 4.0),
    (datetime(1999, 12, 31, 23, 59, 59), 'quo"te, comma', "multi\nline", 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 8.5, 9.5),
    (datetime(2024, 2, 29), "", None, -0.0, 1.7976931348623157e308, 5e-324, 100.0, 0.0, 0.0, 0.0, 0.0),
    (datetime(2024, 3, 1), "x" * 4000 + ",\"", "Compute", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
]


def test_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ROWS, CLEAN_SCHEMA)
    path = str(tmp_path / "clean")
    write_clean_csv(df, path, sort_series_order())
    write_clean_csv(df, path, sort_series_order())  # a second run replaces, never appends
    assert [*(tmp_path / "clean").glob("part-*.csv.gz")] and not [*(tmp_path / "clean").glob("part-*.csv")]
    back = read_clean_csv(spark, path)
    assert back.schema == CLEAN_SCHEMA
    assert_same_rows(back.toPandas(), df.toPandas(), "round trip")
    got = {r.region: r for r in back.collect()}
    assert got[""].service_type is None and got["west "].service_type == " Storage"


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("bad", ["2024-02-30 00:00:00.000000", "2024-01-05", "01/05/2024 00:00:00.000000"])
def test_strict_reload_fails_on_a_bad_date(spark, tmp_path, ansi, bad):
    path = tmp_path / "bad"
    path.mkdir()
    header = ",".join(CLEAN_SCHEMA.fieldNames())
    (path / "part-0.csv").write_text(header + f"\n2024-01-01 00:00:00.000000,r,s,1,1,1,1,1,1,1,1\n{bad},r,s,1,1,1,1,1,1,1,1\n")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match=bad.split(" ")[0]):
            read_clean_csv(spark, str(path)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
