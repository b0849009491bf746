SELECT * EXCLUDE (is_last, rule_name) FROM trigger_versions WHERE is_last
