SELECT *, event_time::DATE AS play_date, date_trunc('minute', event_time) AS clock_minute,
       ((hour(event_time) + 7) % 24 * 60 + minute(event_time))::INTEGER AS local_minute
FROM play_events
WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND event_time IS NOT NULL
