${anomalies_by_rules}
