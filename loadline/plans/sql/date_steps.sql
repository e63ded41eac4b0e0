WITH steps AS (
  SELECT region, service_type, date, lag(date) OVER (PARTITION BY region, service_type ORDER BY date) AS prev_date
  FROM usage_typed WHERE region IS NOT NULL AND service_type IS NOT NULL
)
SELECT region, service_type, date, prev_date, CAST(floor((epoch_us(date) - epoch_us(prev_date)) / 1000000.0) AS BIGINT) AS step_seconds
FROM steps WHERE prev_date IS NOT NULL
