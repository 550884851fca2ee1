-- Every different record with its members; reason is null for those that hold an event.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(record_value) AND regexp_matches(record_value, '^\s*\{')
                    -- DuckDB's parser also takes trailing commas and NaN, which JSON does not allow.
                    AND NOT regexp_matches(regexp_replace(record_value, '"([^"\\]|\\.)*"', '""', 'g'),
                                           ',\s*[}\]]|NaN|Inf')
                   THEN record_value END AS object
    FROM (SELECT DISTINCT * FROM topic_records)
), members AS (
    SELECT *, object ->> '$.user_id' AS user_id, object ->> '$.role_id' AS role_id,
           object ->> '$.game_id' AS game_id, object ->> '$.event_time' AS time_text
    FROM objects
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
                    AND time_text NOT LIKE '0000%'
                   THEN try_cast(left(time_text, 23) AS TIMESTAMP) END AS event_time
    FROM members
)
SELECT * EXCLUDE (object, time_text),
       event_time::DATE AS play_date,
       date_trunc('minute', event_time) AS clock_minute,
       ((hour(event_time) + 7) % 24 * 60 + minute(event_time))::INTEGER AS local_minute,
       CASE WHEN record_value IS NULL OR regexp_full_match(record_value, '[ \t\r\n]*') THEN 'empty'
            WHEN object IS NULL THEN 'bad_json'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN game_id IS NULL THEN 'missing_game_id'
            WHEN event_time IS NULL THEN 'bad_event_time' END AS reason
FROM timed
