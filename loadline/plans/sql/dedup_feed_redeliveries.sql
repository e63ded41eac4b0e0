SELECT delivery_id, record_id, batch_id, arrived_at, date, region, service_type, demand_units, capacity_allocated, cost_usd, availability, market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, delivery_id) AS rn FROM usage_feed)
WHERE rn = 1
