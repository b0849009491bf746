SELECT batch_start AS landed_date, * EXCLUDE (batch_start, is_last, rule_name) FROM daily_versions
