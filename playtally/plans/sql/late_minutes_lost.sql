WITH graces AS (
    SELECT unnest([0, 5, 60, 3600, 86400]) AS grace_seconds
), arrivals AS (
    SELECT *, max(event_time) OVER (PARTITION BY partition_no ORDER BY record_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM parsed_records
    WHERE reason IS NULL
), minutes AS (
    SELECT grace_seconds, user_id, game_id, play_date, clock_minute, count(*) AS sent,
           count(*) FILTER (play_date + INTERVAL 1 DAY + to_seconds(grace_seconds) <= seen_before) AS late
    FROM (SELECT *, unnest((SELECT list(grace_seconds) FROM graces)) AS grace_seconds FROM arrivals)
    GROUP BY ALL
)
SELECT grace_seconds, coalesce(sum(late), 0)::BIGINT AS late_events, count(sent) AS all_minutes,
       count(*) FILTER (late = sent) AS lost_minutes,
       count(DISTINCT (user_id, game_id, play_date)) FILTER (late = sent) AS affected_keys
FROM graces
LEFT JOIN minutes USING (grace_seconds)
GROUP BY grace_seconds
