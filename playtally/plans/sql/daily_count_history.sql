WITH run_starts AS (
    SELECT *, lag(distinct_minutes) OVER (PARTITION BY user_id, game_id, play_date ORDER BY update_id) AS previous
    FROM kept_updates
    QUALIFY previous IS DISTINCT FROM distinct_minutes
)
SELECT user_id, game_id, play_date, update_id AS first_update_id, distinct_minutes,
       distinct_minutes - coalesce(previous, 0) AS minutes_change, emitted_at AS valid_from,
       lead(emitted_at) OVER (PARTITION BY user_id, game_id, play_date ORDER BY update_id) AS valid_to
FROM run_starts
