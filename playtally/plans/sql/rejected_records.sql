SELECT partition_no, record_offset, record_key, record_value, reason FROM parsed_records WHERE reason IS NOT NULL
