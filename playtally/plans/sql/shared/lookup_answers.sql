-- What each play-time request returns, and from where.
WITH asked AS (
    SELECT r.*, CASE WHEN json_valid(c.cache_value) THEN
                CASE WHEN json_type(c.cache_value, '$.distinct_minutes') IN ('BIGINT', 'UBIGINT')
                     THEN try_cast(c.cache_value ->> '$.distinct_minutes' AS BIGINT) END END AS cached,
           d.distinct_minutes AS exact
    FROM (SELECT DISTINCT * FROM service_requests WHERE endpoint = 'play_time') r
    LEFT JOIN cache_entries c
           ON c.cache_key = 'user_game_time:' || r.user_id || ':' || nullif(r.game_id, '') || ':' || r.as_of_date
          AND c.expires_at > r.requested_at AND c.expires_at <= r.requested_at + INTERVAL 24 HOUR
    LEFT JOIN daily_play_time d
           ON d.user_id = r.user_id AND d.game_id = nullif(r.game_id, '') AND d.play_date = r.as_of_date
)
SELECT request_id, user_id, game_id, coalesce(cached, exact) AS distinct_minutes,
       if(cached IS NULL, 'exact', 'cache') AS match_kind, as_of_date, requested_at
FROM asked
WHERE coalesce(cached, exact) IS NOT NULL
UNION ALL
SELECT a.request_id, a.user_id, d.game_id, d.distinct_minutes,
       if(a.game_id <> '', 'fallback_all', 'all'), a.as_of_date, a.requested_at
FROM asked a
JOIN daily_play_time d ON d.user_id = a.user_id AND d.play_date = a.as_of_date
WHERE coalesce(cached, exact) IS NULL
