WITH lookups AS (
    SELECT DISTINCT *, user_id || ':' || game_id || ':' || as_of_date AS row_key
    FROM service_requests
    WHERE endpoint = 'play_time' AND game_id <> ''
), seen AS (
    SELECT as_of_date, s.expires_at <= requested_at AS is_expired,
           coalesce(s.expires_at > requested_at AND s.expires_at <= requested_at + INTERVAL 24 HOUR, false) AS is_hit,
           p.expires_at > requested_at AND p.expires_at <= requested_at + INTERVAL 24 HOUR AS processor_is_live
    FROM lookups
    LEFT JOIN cache_entries s ON s.cache_key = 'user_game_time:' || row_key
    LEFT JOIN cache_entries p ON p.cache_key = 'game_time:' || row_key
)
SELECT as_of_date, count(*) AS lookups, count(*) FILTER (is_hit) AS hits, count(*) FILTER (is_expired) AS expired,
       count(*) FILTER (processor_is_live AND NOT is_hit) AS processor_only,
       count(*) FILTER (is_hit) / count(*) AS hit_rate
FROM seen
GROUP BY as_of_date
