"""Results do not depend on how series are cut into buckets, and quantiles equal sorting."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tests.conftest import data_root
from loadline.operators import  impute, quantiles, series
from loadline.operators.ordering import sort_series_order, with_positions
from loadline.operators.quantiles import exact_quantiles
from loadline.sources import read_usage_typed, table_path


@pytest.fixture(scope="module")
def typed(spark):
    return read_usage_typed(spark, table_path(str(data_root() / "odd"), "usage_typed"))


def _unused(*args, **kwargs):
    raise AssertionError("a step that small groups do not need")


def test_values_of_small_groups_are_shuffled_once(typed, monkeypatch):
    find = lambda **size: quantiles.exact_quantiles(typed, ["demand_units", "cost_usd"], {"q1": 0.25, "med": 0.5}, ["region"], **size).toPandas()
    counted = find(group_rows=1)
    monkeypatch.setattr(quantiles, "null_safe_join", _unused)
    assert_same_rows(find(), counted, "quantiles")


def test_only_rows_without_demand_meet_the_medians(typed, monkeypatch):
    joined, join = [], impute.salted_left_join
    expected = impute.impute_group_median(typed).toPandas()
    monkeypatch.setattr(impute, "salted_left_join", lambda rows, *rest: joined.append(rows.where("demand_units is not null").count()) or join(rows, *rest))
    assert_same_rows(impute.impute_written(typed).toPandas(), expected, "filled")
    assert joined == [0]


def _numpy_quantile(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    if len(v) == 0:
        return None
    h = p * (len(v) - 1)
    k = int(np.floor(h))
    k1 = min(k + 1, len(v) - 1)
    return v[k] if h == k else v[k] + (h - k) * (v[k1] - v[k])


def test_exact_quantiles_equal_sorting(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("wide", 4000), ("tiny", 3), ("one", 1), ("none", 0)):
        vals = np.round(rng.lognormal(3, 2, n), 3)
        vals[: n // 4] = 1e9 + np.arange(n // 4) / 1e6  # values that single precision cannot tell apart
        if g == "wide":
            vals[:1500] = 42.0  # a value repeated across a third of the group
        rows += [(g, float(v)) for v in vals]
    rows += [("none", None), ("wide", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    probs = {"p0": 0.0, "q1": 0.25, "med": 0.5, "q3": 0.75, "p8": 0.8, "p1": 1.0}
    got = exact_quantiles(df, ["x"], probs, ["g"]).collect()
    assert {r.g for r in got} == {"wide", "tiny", "one", "none"}
    for r in got:
        vals = [x for g, x in rows if g == r.g and x is not None]
        assert r.n == len(vals)
        for name, p in probs.items():
            exp = _numpy_quantile(vals, p)
            assert (r[name] is None and exp is None) or r[name] == pytest.approx(exp, rel=1e-12)


def test_global_exact_quantiles_of_two_columns(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(0, 1, 3000), np.full(2000, 0.5), rng.exponential(5, 1000)])
    df = spark.createDataFrame([(float(x), float(-x)) for x in vals], "a double, b double").repartition(6)
    got = {r.column_name: r for r in exact_quantiles(df, ["a", "b"], {"q1": 0.25, "q3": 0.75}).collect()}
    for col, data in (("a", vals), ("b", -vals)):
        assert got[col].n == len(data)
        assert got[col].q1 == pytest.approx(_numpy_quantile(data, 0.25), rel=1e-12)
        assert got[col].q3 == pytest.approx(_numpy_quantile(data, 0.75), rel=1e-12)


@pytest.mark.parametrize("p", [0.25, 0.5, 0.8])
def test_approx_quantiles_stay_within_one_percent_rank(spark, p):
    from loadline.operators.quantiles import approx_quantiles

    rng = np.random.default_rng(5)
    vals = np.round(rng.lognormal(2, 1.5, 20000), 2)
    df = spark.createDataFrame([(float(x),) for x in vals], "x double").repartition(8)
    q = approx_quantiles(df, ["x"], {"q": p}).first().q
    n = len(vals)
    assert (vals <= q).sum() >= int((p - 0.01) * n) and (vals >= q).sum() >= int((1 - p - 0.01) * n)


def test_positions_are_dense_and_ordered(typed):
    pos = with_positions(typed, sort_series_order(), num_partitions=5)
    n = typed.count()
    stats = pos.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(stats) == (1, n, n)
    ordered = [tuple(r) for r in typed.orderBy(*sort_series_order()).collect()]
    by_pos = [tuple(r)[1:] for r in pos.orderBy("position").collect()]
    assert by_pos == ordered
