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
  FROM usage_raw
),
pd AS (
  SELECT CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 1), '') AS INTEGER), 0) < 24 AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 2), '') AS INTEGER), 0) < 60 AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 3), '') AS INTEGER), 0) < 60
              THEN TRY_CAST(split_part(date, ' ', 1) AS DATE) + to_seconds(coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 1), '') AS INTEGER), 0) * 3600 + coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 2), '') AS INTEGER), 0) * 60 + coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 3), '') AS INTEGER), 0)) END AS TIMESTAMP) AS date, region, service_type, demand_units, capacity_allocated, cost_usd, availability, market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index FROM r
)
SELECT * FROM pd WHERE date IS NOT NULL
