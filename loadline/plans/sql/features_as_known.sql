WITH r AS (
  SELECT delivery_id, record_id, batch_id, arrived_at,
         CASE WHEN CAST(date AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(date AS VARCHAR) END AS date,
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
f AS (
  SELECT delivery_id, record_id, batch_id, arrived_at, date, region, service_type, demand_units, capacity_allocated, cost_usd, availability, market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, delivery_id) AS rn FROM r)
  WHERE rn = 1
),
p AS (
  SELECT record_id, arrived_at, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 1), '') AS INTEGER), 0) < 24 AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 2), '') AS INTEGER), 0) < 60 AND coalesce(TRY_CAST(nullif(split_part(split_part(date, ' ', 2), ':', 3), '') AS INTEGER), 0) < 60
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
  FROM f
),
latest AS (
  SELECT region, service_type, date, record_id, arrived_at, demand_units, capacity_allocated, cost_usd, availability, market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
  FROM (SELECT *, row_number() OVER (PARTITION BY region, service_type, date ORDER BY arrived_at DESC, record_id DESC) AS rn
        FROM p WHERE date IS NOT NULL AND region IS NOT NULL AND service_type IS NOT NULL)
  WHERE rn = 1
),
known AS (
  SELECT l.region, l.service_type, l.date, p.date AS known_date, last(p.demand_units ORDER BY p.arrived_at, p.record_id) AS demand_units
  FROM latest l JOIN p ON l.region = p.region AND l.service_type = p.service_type AND p.date < l.date AND p.arrived_at < l.date
  GROUP BY ALL
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY region, service_type, date ORDER BY known_date DESC) AS back FROM known
)
SELECT l.region, l.service_type, l.date, l.demand_units, max(k.known_date) AS known_date,
       max(CASE WHEN back = 1 THEN k.demand_units END) AS lag_1, max(CASE WHEN back = 7 THEN k.demand_units END) AS lag_7,
       CASE WHEN count(k.demand_units) = 7 THEN avg(k.demand_units) END AS rolling_mean_7
FROM latest l LEFT JOIN k ON l.region = k.region AND l.service_type = k.service_type AND l.date = k.date AND back <= 7
GROUP BY ALL
