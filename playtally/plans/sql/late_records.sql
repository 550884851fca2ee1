SELECT partition_no, record_offset, user_id, game_id,
       coalesce(max(event_time) OVER earlier >= play_date + INTERVAL 86405 SECOND, false) AS late_by_event_time,
       coalesce(max(record_time) OVER earlier >= record_time::DATE + INTERVAL 1 DAY, false) AS late_by_record_time
FROM parsed_records
WHERE reason IS NULL
WINDOW earlier AS (PARTITION BY partition_no ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY late_by_event_time OR late_by_record_time
