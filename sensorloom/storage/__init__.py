"""Storage layer: catalog tables, table maintenance and SQL database sinks."""
