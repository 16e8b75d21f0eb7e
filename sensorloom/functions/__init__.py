"""Column expressions that define the semantics of timestamps, values and payload fields."""
