if(bool_or(isnan(min_value)), 'NaN'::DOUBLE, min(min_value)) AS min_value,
max(max_value) AS max_value,
sum(avg_value * reading_count) / nullif(sum(reading_count), 0) AS avg_value,
coalesce(sum(reading_count), 0)::BIGINT AS reading_count
