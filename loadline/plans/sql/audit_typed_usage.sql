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
SELECT CAST("check" AS VARCHAR) AS "check", CAST(column_name AS VARCHAR) AS column_name, CAST(region AS VARCHAR) AS region,
       CAST(service_type AS VARCHAR) AS service_type, CAST(metric AS VARCHAR) AS metric, CAST(value AS DOUBLE) AS value FROM (
SELECT 'shape' AS "check", NULL AS column_name, NULL AS region, NULL AS service_type, 'n_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM t
UNION ALL SELECT 'shape', NULL, NULL, NULL, 'n_columns', 11.0e0
UNION ALL SELECT 'nulls', 'date', NULL, NULL, 'null_count', CAST(count_if(date IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'region', NULL, NULL, 'null_count', CAST(count_if(region IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'service_type', NULL, NULL, 'null_count', CAST(count_if(service_type IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'demand_units', NULL, NULL, 'null_count', CAST(count_if(demand_units IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'capacity_allocated', NULL, NULL, 'null_count', CAST(count_if(capacity_allocated IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'cost_usd', NULL, NULL, 'null_count', CAST(count_if(cost_usd IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'availability', NULL, NULL, 'null_count', CAST(count_if(availability IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'market_demand_index', NULL, NULL, 'null_count', CAST(count_if(market_demand_index IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'gdp_growth', NULL, NULL, 'null_count', CAST(count_if(gdp_growth IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'customer_growth_rate', NULL, NULL, 'null_count', CAST(count_if(customer_growth_rate IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT 'nulls', 'industry_mix_index', NULL, NULL, 'null_count', CAST(count_if(industry_mix_index IS NULL) AS DOUBLE) FROM t
UNION ALL SELECT DISTINCT 'gaps', NULL, region, service_type, 'has_gap', 1.0e0 FROM (
  SELECT region, service_type, date - lag(date) OVER (PARTITION BY region, service_type ORDER BY date) AS step
  FROM t WHERE region IS NOT NULL AND service_type IS NOT NULL
) WHERE step > INTERVAL 1 DAY
UNION ALL SELECT 'distribution', 'demand_units', NULL, NULL, metric, value FROM (
  SELECT CAST(count(demand_units) AS DOUBLE) AS "count", avg(demand_units) AS mean, stddev_samp(demand_units) AS std, min(demand_units) AS "min",
         quantile_cont(demand_units, 0.25) AS p25, quantile_cont(demand_units, 0.5) AS p50, quantile_cont(demand_units, 0.75) AS p75, max(demand_units) AS "max" FROM t
) UNPIVOT INCLUDE NULLS (value FOR metric IN ("count", mean, std, "min", p25, p50, p75, "max"))
UNION ALL SELECT 'distribution', 'capacity_allocated', NULL, NULL, metric, value FROM (
  SELECT CAST(count(capacity_allocated) AS DOUBLE) AS "count", avg(capacity_allocated) AS mean, stddev_samp(capacity_allocated) AS std, min(capacity_allocated) AS "min",
         quantile_cont(capacity_allocated, 0.25) AS p25, quantile_cont(capacity_allocated, 0.5) AS p50, quantile_cont(capacity_allocated, 0.75) AS p75, max(capacity_allocated) AS "max" FROM t
) UNPIVOT INCLUDE NULLS (value FOR metric IN ("count", mean, std, "min", p25, p50, p75, "max"))
)
