WITH r AS (
  SELECT CASE WHEN CAST(date AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(date AS VARCHAR) END AS date,
         CASE WHEN CAST(region AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(region AS VARCHAR) END AS region,
         CASE WHEN CAST(service_type AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(service_type AS VARCHAR) END AS service_type,
         CASE WHEN CAST(demand_units AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(demand_units AS VARCHAR) END AS demand_units,
         CASE WHEN CAST(capacity_allocated AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(capacity_allocated AS VARCHAR) END AS capacity_allocated,
         CASE WHEN CAST(cost_usd AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(cost_usd AS VARCHAR) END AS cost_usd,
         CASE WHEN CAST(availability AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(availability AS VARCHAR) END AS availability,
         CASE WHEN CAST(market_demand_index AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(market_demand_index AS VARCHAR) END AS market_demand_index,
         CASE WHEN CAST(gdp_growth AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(gdp_growth AS VARCHAR) END AS gdp_growth,
         CASE WHEN CAST(customer_growth_rate AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(customer_growth_rate AS VARCHAR) END AS customer_growth_rate,
         CASE WHEN CAST(industry_mix_index AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(industry_mix_index AS VARCHAR) END AS industry_mix_index
  FROM usage_feed
),
p AS (
  SELECT CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 1), '') AS INTEGER), 0) < 24 AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 2), '') AS INTEGER), 0) < 60 AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 3), '') AS INTEGER), 0) < 60
              THEN TRY_CAST(split_part(date, ' ', 1) AS DATE) + to_seconds(coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 1), '') AS INTEGER), 0) * 3600 + coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 2), '') AS INTEGER), 0) * 60 + coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 3), '') AS INTEGER), 0)) END AS TIMESTAMP) AS date,
         region, service_type,
         CASE WHEN regexp_full_match(demand_units, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(demand_units AS DOUBLE) END AS demand_units,
         CASE WHEN regexp_full_match(capacity_allocated, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(capacity_allocated AS DOUBLE) END AS capacity_allocated,
         CASE WHEN regexp_full_match(cost_usd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(cost_usd AS DOUBLE) END AS cost_usd,
         CASE WHEN regexp_full_match(availability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(availability AS DOUBLE) END AS availability,
         CASE WHEN regexp_full_match(market_demand_index, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(market_demand_index AS DOUBLE) END AS market_demand_index,
         CASE WHEN regexp_full_match(gdp_growth, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(gdp_growth AS DOUBLE) END AS gdp_growth,
         CASE WHEN regexp_full_match(customer_growth_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(customer_growth_rate AS DOUBLE) END AS customer_growth_rate,
         CASE WHEN regexp_full_match(industry_mix_index, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(industry_mix_index AS DOUBLE) END AS industry_mix_index,
         cost_usd IS NOT NULL AND NOT regexp_full_match(cost_usd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS cost_unreadable
  FROM r
),
d AS (
  SELECT DISTINCT * FROM p WHERE date IS NOT NULL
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
      CASE WHEN cost_usd IS NULL AND NOT cost_unreadable THEN demand_units * CASE WHEN service_type = 'Compute' THEN 0.085e0 ELSE 0.022e0 END ELSE cost_usd END AS cost_usd,
      CASE WHEN CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END IS NULL THEN NULL WHEN 99e0 IS NOT NULL AND CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END < 99e0 THEN 99e0 WHEN 100e0 IS NOT NULL AND CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END > 100e0 THEN 100e0 ELSE CASE WHEN availability > 100 THEN 99.99e0 ELSE availability END END AS availability)
  FROM i
),
fences AS (
  SELECT quantile_cont(demand_units, 0.25) AS dq1, quantile_cont(demand_units, 0.75) AS dq3,
         quantile_cont(capacity_allocated, 0.25) AS cq1, quantile_cont(capacity_allocated, 0.75) AS cq3
  FROM f
),
c AS (
SELECT date, region, service_type, CASE WHEN demand_units IS NULL THEN NULL WHEN dq1 - 1.5e0 * (dq3 - dq1) IS NOT NULL AND demand_units < dq1 - 1.5e0 * (dq3 - dq1) THEN dq1 - 1.5e0 * (dq3 - dq1) WHEN dq3 + 1.5e0 * (dq3 - dq1) IS NOT NULL AND demand_units > dq3 + 1.5e0 * (dq3 - dq1) THEN dq3 + 1.5e0 * (dq3 - dq1) ELSE demand_units END AS demand_units,
       CASE WHEN capacity_allocated IS NULL THEN NULL WHEN cq1 - 1.5e0 * (cq3 - cq1) IS NOT NULL AND capacity_allocated < cq1 - 1.5e0 * (cq3 - cq1) THEN cq1 - 1.5e0 * (cq3 - cq1) WHEN cq3 + 1.5e0 * (cq3 - cq1) IS NOT NULL AND capacity_allocated > cq3 + 1.5e0 * (cq3 - cq1) THEN cq3 + 1.5e0 * (cq3 - cq1) ELSE capacity_allocated END AS capacity_allocated, cost_usd, availability, market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
FROM f CROSS JOIN fences
)
SELECT * FROM c
