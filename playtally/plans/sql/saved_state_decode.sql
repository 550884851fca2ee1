WITH newest AS (
    SELECT *, string_split(state_key, '-') AS pieces
    FROM state_versions
    QUALIFY row_number() OVER (PARTITION BY state_key, window_start ORDER BY change_id DESC) = 1
)
SELECT state_key, window_start, change_id, pieces[1] AS user_id, pieces[2] AS game_id, len(pieces) = 2 AS key_is_sound,
       minutes, len(minutes) AS distinct_minutes
FROM newest
WHERE minutes_json IS NOT NULL
