"""Jobs without a fixed result: sketched quantiles meet their rank bound, the preview is raw rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import data_root
from loadline.columns import SERIES_KEYS
from loadline.plans import raw, typed
from loadline.sources import read_usage_typed, table_path

RANK_ERROR = 0.01


def within_rank(values: np.ndarray, v: float, p: float) -> bool:
    n = len(values)
    return (values <= v).sum() >= math.floor((p - RANK_ERROR) * n) and (values >= v).sum() >= math.floor((1 - p - RANK_ERROR) * n)


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "odd")


@pytest.fixture(scope="module")
def frame(spark, folder):
    return read_usage_typed(spark, table_path(folder, "usage_typed")).toPandas()


def test_approx_fences(spark, folder, frame):
    for r in typed.approx_iqr_fences(spark, folder).collect():
        vals = frame[r.column_name].dropna().to_numpy()
        assert within_rank(vals, r.q1, 0.25) and within_rank(vals, r.q3, 0.75)
        assert r.iqr == r.q3 - r.q1 and r.lower == r.q1 - 1.5 * r.iqr and r.upper == r.q3 + 1.5 * r.iqr


def test_approx_distribution(spark, folder, frame):
    for r in typed.approx_describe_distribution(spark, folder).collect():
        vals = frame[r.column_name].dropna().to_numpy()
        assert r["count"] == len(vals) and r["min"] == vals.min() and r["max"] == vals.max()
        assert r["mean"] == pytest.approx(vals.mean(), rel=1e-9) and r["std"] == pytest.approx(vals.std(ddof=1), rel=1e-9)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert within_rank(vals, r[name], p)


def test_approx_series_medians(spark, folder, frame):
    keyed = frame.dropna(subset=list(SERIES_KEYS))
    got = typed.approx_series_medians(spark, folder).collect()
    assert len(got) == keyed.groupby(list(SERIES_KEYS)).ngroups
    for r in got:
        vals = keyed[(keyed.region == r.region) & (keyed.service_type == r.service_type)].demand_units.dropna().to_numpy()
        assert r.demand_count == len(vals)
        assert (r.median_demand is None) if len(vals) == 0 else within_rank(vals, r.median_demand, 0.5)


def test_approx_cutoff(spark, folder, frame):
    cutoff = typed.approx_split_cutoff(spark, folder).first().cutoff
    dates = frame.date.to_numpy()
    assert within_rank(dates, np.datetime64(cutoff), 0.8)


def test_preview_is_five_raw_rows(spark, folder):
    preview = raw.preview_raw(spark, folder).collect()
    everything = {tuple(r) for r in raw.read_raw_usage_job(spark, folder).collect()}
    assert len(preview) == 5 and all(tuple(r) in everything for r in preview)
