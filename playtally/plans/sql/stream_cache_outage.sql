WITH delivered AS (
    SELECT *, (SELECT max(record_time) FROM topic_records) - record_time AS age FROM parsed_records WHERE reason IS NULL
), counts AS (
    SELECT user_id, game_id, record_time::DATE AS play_date, count(DISTINCT local_minute) AS distinct_minutes,
           nullif(count(DISTINCT local_minute) FILTER (age > INTERVAL 48 HOUR), 0) AS before_outage,
           bool_or(age <= INTERVAL 24 HOUR) AS written_afterwards
    FROM delivered
    GROUP BY user_id, game_id, record_time::DATE
)
SELECT user_id, game_id, play_date, distinct_minutes,
       coalesce(max(distinct_minutes) FILTER (written_afterwards) OVER same_key, max(before_outage) OVER same_key)
           AS cached_minutes
FROM counts
WINDOW same_key AS (PARTITION BY user_id || ':' || game_id, play_date)
