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
med AS (
  SELECT region, service_type, quantile_cont(demand_units, 0.5) AS median_demand
  FROM t WHERE region IS NOT NULL AND service_type IS NOT NULL
  GROUP BY region, service_type
)
SELECT t.* REPLACE (CASE WHEN t.region IS NOT NULL AND t.service_type IS NOT NULL THEN coalesce(t.demand_units, med.median_demand) END AS demand_units)
FROM t LEFT JOIN med ON t.region = med.region AND t.service_type = med.service_type
