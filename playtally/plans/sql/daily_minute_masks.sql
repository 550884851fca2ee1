WITH days AS (SELECT user_id, play_date, list(DISTINCT local_minute) AS minutes FROM kept_events GROUP BY ALL)
SELECT user_id, play_date,
       array_to_string([printf('%02x', coalesce(list_sum([1 << (m % 8) FOR m IN minutes IF m // 8 = byte]), 0)::INTEGER)
                        FOR byte IN range(180)], '') AS mask_hex,
       len(minutes) AS active_minutes
FROM days
