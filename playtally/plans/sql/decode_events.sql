SELECT partition_no, record_offset, record_time, user_id, role_id, game_id, event_time
FROM parsed_records
WHERE reason IS NULL
