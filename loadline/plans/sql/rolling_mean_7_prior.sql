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
SELECT *, CASE WHEN region IS NOT NULL AND service_type IS NOT NULL AND count(demand_units) OVER w7 = 7 THEN avg(demand_units) OVER w7 END AS rolling_mean_7_prior
FROM t
WINDOW w7 AS (PARTITION BY region, service_type ORDER BY date, demand_units NULLS LAST, capacity_allocated NULLS LAST, cost_usd NULLS LAST, availability NULLS LAST, market_demand_index NULLS LAST, gdp_growth NULLS LAST, customer_growth_rate NULLS LAST, industry_mix_index NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
