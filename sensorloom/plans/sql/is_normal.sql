(NOT isnan(value) AND value BETWEEN 0 AND 100)
