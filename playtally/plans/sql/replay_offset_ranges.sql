WITH ranges AS (
    SELECT partition_no, play_date, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           count(*) AS day_events
    FROM parsed_records
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT r.partition_no, r.play_date, first_offset, last_offset, day_events,
       count(*) FILTER (record_offset BETWEEN first_offset AND last_offset) AS records_in_range,
       min(record_offset) FILTER (reason IS NULL AND event_time >= r.play_date + INTERVAL 86405 SECOND)
           AS closing_offset
FROM ranges r
JOIN parsed_records p ON p.partition_no = r.partition_no
GROUP BY r.partition_no, r.play_date, first_offset, last_offset, day_events
