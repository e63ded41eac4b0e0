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
)
SELECT 'demand_units' AS column_name, count(demand_units) AS "count", avg(demand_units) AS mean, stddev_samp(demand_units) AS std, min(demand_units) AS "min",
       quantile_cont(demand_units, 0.25) AS p25, quantile_cont(demand_units, 0.5) AS p50, quantile_cont(demand_units, 0.75) AS p75, max(demand_units) AS "max"
FROM t
UNION ALL
SELECT 'capacity_allocated' AS column_name, count(capacity_allocated) AS "count", avg(capacity_allocated) AS mean, stddev_samp(capacity_allocated) AS std, min(capacity_allocated) AS "min",
       quantile_cont(capacity_allocated, 0.25) AS p25, quantile_cont(capacity_allocated, 0.5) AS p50, quantile_cont(capacity_allocated, 0.75) AS p75, max(capacity_allocated) AS "max"
FROM t
