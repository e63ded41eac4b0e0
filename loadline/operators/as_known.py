"""History features as they were known at the time, from a log of late and restated readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadline.columns import DATE, DEMAND, SERIES_KEYS
from loadline.functions import keyed
from loadline.operators.series import over_series
from loadline.storage import staged


def _before(w: WindowSpec, readings: int) -> dict[str, Column]:
    return {"_before": F.collect_list(F.struct(DATE, "_versions")).over(w.rowsBetween(-readings, -1))}


def features_as_known(first: DataFrame, readings: int = 7, look_back: int = 32) -> DataFrame:
    """The last value, the one ``readings`` back and their mean for each reading, from what had arrived before its date.

    ``first`` holds each record's first delivery, with dates parsed and measures coerced. A reading's versions
    are kept in order of arrival, and each later reading sees the newest that had arrived before its own
    date. Readings that had not arrived at all are passed over, so how far back to look is not known
    beforehand: ``look_back`` grows until no row lacks readings that lie further back.
    """
    version = F.struct("arrived_at", "record_id", DEMAND)
    versions = staged(first.where(keyed([*SERIES_KEYS, DATE])).groupBy(*SERIES_KEYS, DATE).agg(F.sort_array(F.collect_list(version)).alias("_versions")), "versions")

    def known(row: Column) -> Column:
        """A reading with its newest version before the date of the row that looks back; no version if none had arrived."""
        return F.struct(row[DATE].alias(DATE), F.get(F.reverse(F.filter(row["_versions"], lambda v: v["arrived_at"] < F.col(DATE))), 0).alias("version"))

    while True:
        before = partial(_before, readings=look_back)
        rows = over_series(versions, before, order=[F.col(DATE)], reach=look_back)
        seen = F.filter(F.transform("_before", known), lambda r: r["version"].isNotNull())
        rows = rows.select(*SERIES_KEYS, DATE, F.element_at("_versions", -1)[DEMAND].alias(DEMAND), (F.size("_before") == look_back).alias("_more"), F.slice(F.reverse(seen), 1, readings).alias("_seen"))
        found = staged(rows, "as-known")
        if found.where(F.col("_more") & (F.size("_seen") < readings)).isEmpty():
            break
        look_back *= 4
    values = F.transform("_seen", lambda r: r["version"][DEMAND])
    whole = (F.size("_seen") == readings) & ~F.exists(values, lambda v: v.isNull())
    mean = F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / readings
    features = {"known_date": F.get("_seen", 0)[DATE], "lag_1": F.get(values, 0), f"lag_{readings}": F.get(values, readings - 1), f"rolling_mean_{readings}": F.when(whole, mean)}
    return found.select(*SERIES_KEYS, DATE, DEMAND, *[c.alias(name) for name, c in features.items()])
