"""Date layouts, CSV folders and the demand forecast."""

from __future__ import annotations

from pyspark.sql import functions as F
from loadline.columns import FILE_DATE_LAYOUTS
from loadline.functions import parse_day_timestamp
from loadline.plans import raw


def test_date_layouts(spark):
    texts = {"01/05/2024": "2024-01-05 00:00:00", "2024-01-05T06:07:08": "2024-01-05 06:07:08", "2024-1-5": "2024-01-05 00:00:00", "2024-1-5 06:07:08": "2024-01-05 06:07:08"}
    texts |= dict.fromkeys(["1/5/2024", "13/01/2024", "02/30/2024", "2024-1-5T06:07:08", "2024-01-05T06:07", "2024-01-05T06:07:60", " 01/05/2024", "01/05/2024\n", "01/05/2024\u2028", "", "x"])
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_day_timestamp(F.col("t"), FILE_DATE_LAYOUTS).cast("string")).collect())
    assert got == texts
    assert df.where(parse_day_timestamp(F.col("t"), ["MM/dd/yyyy"]).isNotNull()).count() == 1


def test_jobs_read_a_csv_file(spark, scratch_dir):
    lines = ["region,date,service_type,demand_units,capacity_allocated,cost_usd,availability,market_demand_index,gdp_growth,customer_growth_rate,industry_mix_index"]
    lines += [f"r,2024-01-0{i},Compute,{i},,,,,,," for i in range(1, 6)]
    with open(f"{scratch_dir}/usage_raw.csv", "w") as f:
        f.write("\n".join(lines))
    assert [(r.region, r.demand_units) for r in raw.clean_usage(spark, scratch_dir).orderBy("date").collect()] == [("r", float(i)) for i in range(1, 6)]
