"""General-purpose DataFrame operators that maintain parallelism under key skew."""
