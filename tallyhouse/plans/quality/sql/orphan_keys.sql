SELECT check_no, value AS missing_key, child_rows FROM {{missing_values}} WHERE check_no <= 7
