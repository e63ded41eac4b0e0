"""Properties that hold for any input: partitioning and order do not change results,
the split partitions the rows, and clipping keeps every row and every null."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tests.conftest import data_root
from loadline.columns import CAPACITY, DEMAND
from loadline.operators import bounds, split
from loadline.plans.pipelines import clean_typed, featurize
from loadline.sources import read_usage_typed, table_path


@pytest.fixture(scope="module")
def typed(spark):
    return read_usage_typed(spark, table_path(str(data_root() / "odd"), "usage_typed"))


def test_features_do_not_depend_on_partitioning_or_order(typed):
    base = featurize(typed).toPandas()
    shuffled = typed.repartition(5, F.rand(17)).orderBy(F.rand(3))
    assert_same_rows(featurize(shuffled).toPandas(), base, "reshuffled features")
    assert_same_rows(featurize(typed.coalesce(1)).toPandas(), base, "one partition")


def test_clean_does_not_depend_on_partitioning(typed):
    base = clean_typed(typed).toPandas()
    assert_same_rows(clean_typed(typed.repartition(7, F.rand(5))).toPandas(), base, "reshuffled clean")


def test_train_and_test_partition_the_rows(typed):
    labelled = split.time_split(typed)
    train, test = split.train_rows(labelled), split.test_rows(labelled)
    assert train.count() + test.count() == typed.count()
    assert_same_rows(train.unionByName(test).toPandas(), typed.toPandas(), "train and test")
    cutoff = split.date_quantile(typed).first().cutoff
    assert train.agg(F.max("date")).first()[0] <= cutoff
    assert test.count() == 0 or test.agg(F.min("date")).first()[0] > cutoff


def test_clipping_keeps_rows_and_nulls(typed):
    clipped = bounds.winsorize_iqr(typed)
    assert clipped.count() == typed.count()
    for c in (DEMAND, CAPACITY):
        assert clipped.where(F.col(c).isNull()).count() == typed.where(F.col(c).isNull()).count()
    fences = {r.column_name: r for r in bounds.iqr_fences(typed).collect()}
    for c in (DEMAND, CAPACITY):
        lo, hi = clipped.agg(F.min(c), F.max(c)).first()
        assert fences[c].lower <= lo and hi <= fences[c].upper
