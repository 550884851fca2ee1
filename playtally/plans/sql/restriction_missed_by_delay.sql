WITH minutes AS (
    SELECT request_id, e.game_id, clock_minute, bool_or(e.game_id = r.game_id) AS is_requested,
           bool_or(record_time <= requested_at) AS is_known
    FROM limit_checks r
    JOIN parsed_records e ON e.user_id = r.user_id AND e.play_date = r.as_of_date AND e.event_time <= r.requested_at
    WHERE reason IS NULL
    GROUP BY request_id, e.game_id, clock_minute
)
SELECT request_id, count(*) FILTER (is_known) AS known_total, count(*) AS true_total,
       count(*) FILTER (is_known AND is_requested) < 60 AND known_total < 120
           AND (count(*) FILTER (is_requested) >= 60 OR true_total >= 120) AS wrongly_allowed
FROM minutes
GROUP BY request_id
HAVING true_total > known_total
