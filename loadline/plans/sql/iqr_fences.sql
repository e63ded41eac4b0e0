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
fences AS (
  SELECT quantile_cont(demand_units, 0.25) AS dq1, quantile_cont(demand_units, 0.75) AS dq3,
         quantile_cont(capacity_allocated, 0.25) AS cq1, quantile_cont(capacity_allocated, 0.75) AS cq3
  FROM t
)
SELECT 'demand_units' AS column_name, dq1 AS q1, dq3 AS q3, dq3 - dq1 AS iqr, dq1 - 1.5e0 * (dq3 - dq1) AS lower, dq3 + 1.5e0 * (dq3 - dq1) AS upper FROM fences
UNION ALL SELECT 'capacity_allocated', cq1, cq3, cq3 - cq1, cq1 - 1.5e0 * (cq3 - cq1), cq3 + 1.5e0 * (cq3 - cq1) FROM fences
