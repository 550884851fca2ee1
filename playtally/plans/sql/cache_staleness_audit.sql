WITH entries AS (
    SELECT cache_key, if(starts_with(cache_key, 'user_game_time:'), 'service', 'processor') AS writer,
           substr(cache_key, strpos(cache_key, ':') + 1) AS row_key,
           CASE WHEN writer = 'processor' THEN
                    CASE WHEN regexp_full_match(cache_value, '\d{1,18}') THEN cache_value::BIGINT END
                WHEN json_valid(cache_value) THEN
                    CASE WHEN json_type(cache_value, '$.distinct_minutes') IN ('BIGINT', 'UBIGINT')
                         THEN try_cast(cache_value ->> '$.distinct_minutes' AS BIGINT) END END AS cached_minutes
    FROM cache_entries
    WHERE starts_with(cache_key, 'user_game_time:') OR starts_with(cache_key, 'game_time:')
)
SELECT cache_key, writer, cached_minutes,
       CASE WHEN count(distinct_minutes) = 1 THEN max(distinct_minutes)::BIGINT END AS stored_minutes,
       CASE WHEN cached_minutes IS NULL THEN 'unreadable'
            WHEN count(distinct_minutes) = 0 THEN 'orphan'
            WHEN count(distinct_minutes) > 1 THEN 'ambiguous'
            WHEN max(distinct_minutes) = cached_minutes THEN 'fresh'
            ELSE 'stale' END AS status
FROM entries
LEFT JOIN daily_play_time ON row_key = user_id || ':' || game_id || ':' || play_date
GROUP BY cache_key, writer, cached_minutes
