{{read_log_since}}
