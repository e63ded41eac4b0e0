SELECT 'date' AS column_name, CAST(count_if(date IS NULL) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'region' AS column_name, CAST(count_if(region IS NULL) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'service_type' AS column_name, CAST(count_if(service_type IS NULL) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'demand_units' AS column_name, CAST(count_if(demand_units IS NULL OR isnan(demand_units)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'capacity_allocated' AS column_name, CAST(count_if(capacity_allocated IS NULL OR isnan(capacity_allocated)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'cost_usd' AS column_name, CAST(count_if(cost_usd IS NULL OR isnan(cost_usd)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'availability' AS column_name, CAST(count_if(availability IS NULL OR isnan(availability)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'market_demand_index' AS column_name, CAST(count_if(market_demand_index IS NULL OR isnan(market_demand_index)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'gdp_growth' AS column_name, CAST(count_if(gdp_growth IS NULL OR isnan(gdp_growth)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'customer_growth_rate' AS column_name, CAST(count_if(customer_growth_rate IS NULL OR isnan(customer_growth_rate)) AS BIGINT) AS null_count FROM usage_typed
UNION ALL SELECT 'industry_mix_index' AS column_name, CAST(count_if(industry_mix_index IS NULL OR isnan(industry_mix_index)) AS BIGINT) AS null_count FROM usage_typed
