if(bool_or(isnan(value)), 'NaN'::DOUBLE, min(value)) AS min_value, max(value) AS max_value,
avg(value) AS avg_value, count(*) AS reading_count
