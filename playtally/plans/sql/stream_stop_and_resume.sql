WITH runs AS (
    SELECT *, record_time < (SELECT max(record_time) FROM topic_records) - INTERVAL 72 HOUR AS in_first_run
    FROM parsed_records
    WHERE reason IS NULL
)
SELECT user_id, game_id, record_time::DATE AS play_date,
       nullif(count(DISTINCT local_minute) FILTER (in_first_run), 0) AS minutes_at_stop,
       count(DISTINCT local_minute) AS distinct_minutes
FROM runs
GROUP BY user_id, game_id, record_time::DATE
