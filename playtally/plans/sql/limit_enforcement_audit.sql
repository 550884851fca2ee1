WITH minutes AS (
    SELECT user_id, game_id, play_date, clock_minute, min(event_time) AS began_at FROM kept_events GROUP BY ALL
), verdicts AS (
    SELECT r.user_id, r.game_id, as_of_date, requested_at,
           count(*) FILTER (m.game_id = r.game_id) >= 60 OR count(m.game_id) >= 120 AS denied
    FROM limit_checks r
    LEFT JOIN minutes m ON m.user_id = r.user_id AND m.play_date = r.as_of_date AND m.began_at <= r.requested_at
    GROUP BY request_id, r.user_id, r.game_id, as_of_date, requested_at
), followed AS (
    SELECT m.user_id, m.game_id, play_date, began_at, arg_max(denied, requested_at) AS denied
    FROM minutes m
    LEFT JOIN verdicts v
           ON v.user_id = m.user_id AND v.game_id = m.game_id AND as_of_date = play_date AND requested_at < began_at
    GROUP BY ALL
)
SELECT game_id, play_date, count(*) FILTER (NOT denied) AS minutes_after_allowed,
       count(*) FILTER (denied) AS minutes_after_denied, count(*) FILTER (denied IS NULL) AS unchecked_minutes,
       count(DISTINCT user_id) FILTER (denied) AS users_after_denied
FROM followed
GROUP BY game_id, play_date
