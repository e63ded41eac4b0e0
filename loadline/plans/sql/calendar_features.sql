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
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(quarter(date) AS INTEGER) AS quarter
FROM t
