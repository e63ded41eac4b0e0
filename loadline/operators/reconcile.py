"""Forecasts of series, regions, services and the total that add up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.columns import DATE, REGION, SERIES_KEYS, SERVICE


def reconciled(series: DataFrame, regions: DataFrame, services: DataFrame, total: DataFrame) -> DataFrame:
    """The figures that add up and lie closest to the given ones.

    All inputs have ``date`` and ``base_units`` for each day, besides the keys of their level. Returns a row for every
    member of each level and day with ``n_series``, ``base_units`` and ``forecast_units``; a day's sum of
    (forecast_units - base_units)**2 / n_series is least. At that minimum each series is its own base less one
    correction for its region, one for its service and one for the day. Spark sums the equations and puts the regions'
    corrections in terms of the others; the rest, one equation for each service, is solved at once.
    """
    members = series.select(*SERIES_KEYS).distinct()
    n_region = members.groupBy(REGION).agg(F.count("*").alias("n"), F.collect_set(SERVICE).alias("_services"))
    pairs = n_region.select("n", F.explode("_services").alias("a"), "_services").select("n", "a", F.explode("_services").alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum(1 / (2 * F.col("n"))).alias("weight"), F.count("*").alias("n")).collect()

    # How far the series' own figures are from those of the region, the service and the day.
    gap = lambda level, keys: level.withColumnRenamed("base_units", "_own").join(series.groupBy(*keys, DATE).agg(F.sum("base_units").alias("_sum")), [*keys, DATE]).withColumn("_gap", F.col("_sum") - F.col("_own")).select(*keys, DATE, "_gap")
    by_region = gap(regions, [REGION]).join(n_region.select(REGION, "n", "_services"), REGION)
    through = by_region.select(DATE, F.explode("_services").alias(SERVICE), (F.col("_gap") / (2 * F.col("n"))).alias("_through")).groupBy(SERVICE, DATE).agg(F.sum("_through").alias("_through"))
    by_service = gap(services, [SERVICE]).join(through, [SERVICE, DATE]).select(SERVICE, DATE, (F.col("_gap") - F.col("_through")).alias("_rest")).collect()
    by_day = gap(total, []).join(by_region.groupBy(DATE).agg(F.sum("_gap").alias("_regions")), DATE).select(DATE, (F.col("_gap") - F.col("_regions") / 2).alias("_rest")).collect()

    names = sorted({r.a for r in shared})
    days = sorted(r[DATE] for r in by_day)
    at, day = {s: i for i, s in enumerate(names)}, {d: i for i, d in enumerate(days)}
    n, size = len(names), {r.a: r.n for r in shared if r.a == r.b}
    left, right = np.zeros((n + 1, n + 1)), np.zeros((n + 1, len(days)))
    for r in shared:
        left[at[r.a], at[r.b]] -= r.weight
    for name, i in at.items():
        left[i, i] += 2 * size[name]
        left[i, n] = left[n, i] = size[name] / 2
    left[n, n] = 1.5 * sum(size.values())
    for r in by_service:
        right[at[r[SERVICE]], day[r[DATE]]] = r["_rest"]
    for r in by_day:
        right[n, day[r[DATE]]] = r["_rest"]
    solved = np.linalg.solve(left, right) if days else right
    spark = series.sparkSession
    # As many rows as services and days.
    services_by = spark.createDataFrame([(s, d, float(solved[i, j])) for s, i in at.items() for d, j in day.items()], f"{SERVICE} string, {DATE} date, _service double")
    days_by = spark.createDataFrame([(d, float(solved[n, j])) for d, j in day.items()], f"{DATE} date, _day double")

    known = series.join(F.broadcast(services_by), [SERVICE, DATE]).join(F.broadcast(days_by), DATE)
    in_region = known.groupBy(REGION, DATE).agg(F.sum("_service").alias("_services"), F.first("_day").alias("_day"), F.count("*").alias("n"))
    in_region = in_region.join(gap(regions, [REGION]), [REGION, DATE]).select(REGION, DATE, ((F.col("_gap") - F.col("n") * F.col("_day") - F.col("_services")) / (2 * F.col("n"))).alias("_region"))
    fitted = known.join(in_region, [REGION, DATE]).withColumn("forecast_units", F.col("base_units") - F.col("_region") - F.col("_service") - F.col("_day"))

    none = F.lit(None).cast("string")
    levels = [fitted.select(*SERIES_KEYS, DATE, F.lit(1).cast("long").alias("n_series"), "base_units", "forecast_units")]
    for keys, level in (([REGION], regions), ([SERVICE], services), ([], total)):
        sums = fitted.groupBy(*keys, DATE).agg(F.count("*").alias("n_series"), F.sum("forecast_units").alias("forecast_units")).join(level, [*keys, DATE])
        levels.append(sums.select(*[F.col(k) if k in keys else none.alias(k) for k in SERIES_KEYS], DATE, "n_series", "base_units", "forecast_units"))
    return levels[0].union(levels[1]).union(levels[2]).union(levels[3])
