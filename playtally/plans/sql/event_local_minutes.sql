WITH cut AS (SELECT user_id, game_id, date_trunc('millisecond', event_time) AS event_time FROM play_events)
SELECT *, event_time + INTERVAL 7 HOUR AS local_time,
       (hour(local_time) * 60 + minute(local_time))::INTEGER AS minute_of_day,
       local_time::DATE AS local_date, event_time::DATE AS play_date
FROM cut
