WITH steps AS (
  SELECT region, service_type, date, lag(date) OVER (PARTITION BY region, service_type ORDER BY date) AS prev_date
  FROM usage_typed WHERE region IS NOT NULL AND service_type IS NOT NULL
)
SELECT DISTINCT region, service_type
FROM steps WHERE prev_date IS NOT NULL AND date - prev_date > INTERVAL 1 DAY
