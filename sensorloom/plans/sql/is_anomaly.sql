(NOT isnan(value) AND (value < 0 OR value > 100))
