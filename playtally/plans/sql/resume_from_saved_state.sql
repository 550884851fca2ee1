WITH saved AS (
    SELECT state_key, window_start::DATE AS play_date, minutes
    FROM state_versions
    QUALIFY row_number() OVER (PARTITION BY state_key, window_start::DATE ORDER BY change_id DESC) = 1
), sightings AS (
    SELECT state_key, play_date, unnest(minutes) AS local_minute, true AS was_saved FROM saved
    UNION ALL
    SELECT user_id || '-' || game_id, record_time::DATE, local_minute, false FROM parsed_records WHERE reason IS NULL
)
SELECT state_key, play_date, count(*) FILTER (was_saved) AS saved_minutes,
       count(DISTINCT local_minute) AS distinct_minutes
FROM sightings
GROUP BY ALL
