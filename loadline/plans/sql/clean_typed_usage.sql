WITH t AS (
  SELECT date, region, service_type,
         CASE WHEN isnan(demand_units) THEN NULL ELSE demand_units END AS demand_units,
         CASE WHEN isnan(capacity_allocated) THEN NULL ELSE capacity_allocated END AS capacity_allocated,
         CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END AS cost_usd,
         CASE WHEN isnan(availability) THEN NULL ELSE availability END AS availability,
         CASE WHEN isnan(market_demand_index) THEN NULL ELSE market_demand_index END AS market_demand_index,
         CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth,
         CASE WHEN isnan(customer_growth_rate) THEN NULL ELSE customer_growth_rate END AS customer_growth_rate,
         CASE WHEN isnan(industry_mix_index) THEN NULL ELSE industry_mix_index END AS industry_mix_index
  FROM usage_typed
),
d AS (
  SELECT DISTINCT * FROM t
),
med AS (
  SELECT region, service_type, quantile_cont(demand_units, 0.5) AS median_demand
  FROM d WHERE region IS NOT NULL AND service_type IS NOT NULL
  GROUP BY region, service_type
),
i AS (
  SELECT d.* REPLACE (CASE WHEN d.region IS NOT NULL AND d.service_type IS NOT NULL THEN coalesce(d.demand_units, med.median_demand) END AS demand_units)
  FROM d d LEFT JOIN med ON d.region = med.region AND d.service_type = med.service_type
),
f AS (
  SELECT * REPLACE (coalesce(capacity_allocated, demand_units * 1.25e0) AS capacity_allocated,
      CASE WHEN cost_usd IS NULL THEN demand_units * CASE WHEN service_type = 'Compute' THEN 0.085e0 ELSE 0.022e0 END ELSE cost_usd END AS cost_usd,
      CASE WHEN CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END IS NULL THEN NULL WHEN 99e0 IS NOT NULL AND CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END < 99e0 THEN 99e0 WHEN 100e0 IS NOT NULL AND CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END > 100e0 THEN 100e0 ELSE CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END END AS availability)
  FROM i
),
fences AS (
  SELECT quantile_cont(demand_units, 0.25) AS dq1, quantile_cont(demand_units, 0.75) AS dq3,
         quantile_cont(capacity_allocated, 0.25) AS cq1, quantile_cont(capacity_allocated, 0.75) AS cq3
  FROM f
)
SELECT date, region, service_type, CASE WHEN demand_units IS NULL THEN NULL WHEN dq1 - 1.5e0 * (dq3 - dq1) IS NOT NULL AND demand_units < dq1 - 1.5e0 * (dq3 - dq1) THEN dq1 - 1.5e0 * (dq3 - dq1) WHEN dq3 + 1.5e0 * (dq3 - dq1) IS NOT NULL AND demand_units > dq3 + 1.5e0 * (dq3 - dq1) THEN dq3 + 1.5e0 * (dq3 - dq1) ELSE demand_units END AS demand_units,
       CASE WHEN capacity_allocated IS NULL THEN NULL WHEN cq1 - 1.5e0 * (cq3 - cq1) IS NOT NULL AND capacity_allocated < cq1 - 1.5e0 * (cq3 - cq1) THEN cq1 - 1.5e0 * (cq3 - cq1) WHEN cq3 + 1.5e0 * (cq3 - cq1) IS NOT NULL AND capacity_allocated > cq3 + 1.5e0 * (cq3 - cq1) THEN cq3 + 1.5e0 * (cq3 - cq1) ELSE capacity_allocated END AS capacity_allocated, cost_usd, availability, market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
FROM f CROSS JOIN fences
