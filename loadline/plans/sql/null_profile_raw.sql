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
)
SELECT 'date' AS column_name, CAST(count_if(date IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'region' AS column_name, CAST(count_if(region IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'service_type' AS column_name, CAST(count_if(service_type IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'demand_units' AS column_name, CAST(count_if(demand_units IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'capacity_allocated' AS column_name, CAST(count_if(capacity_allocated IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'cost_usd' AS column_name, CAST(count_if(cost_usd IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'availability' AS column_name, CAST(count_if(availability IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'market_demand_index' AS column_name, CAST(count_if(market_demand_index IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'gdp_growth' AS column_name, CAST(count_if(gdp_growth IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'customer_growth_rate' AS column_name, CAST(count_if(customer_growth_rate IS NULL) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'industry_mix_index' AS column_name, CAST(count_if(industry_mix_index IS NULL) AS BIGINT) AS null_count FROM r
