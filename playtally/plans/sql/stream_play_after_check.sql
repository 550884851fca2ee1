SELECT DISTINCT request_id, user_id, game_id, event_time,
       (epoch_us(event_time) - epoch_us(requested_at)) // 1000 AS delay_ms
FROM limit_checks
JOIN kept_events USING (user_id, game_id)
WHERE event_time > requested_at AND event_time <= requested_at + INTERVAL 10 MINUTE
