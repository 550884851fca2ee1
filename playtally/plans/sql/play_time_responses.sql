WITH found AS (
    SELECT request_id, r.user_id, r.game_id,
           list({'game_id': d.game_id, 'distinct_minutes': d.distinct_minutes::BIGINT} ORDER BY d.game_id)
               FILTER (d.game_id IS NOT NULL) AS all_games,
           bool_or(d.game_id = r.game_id AND r.game_id <> '') AS is_exact
    FROM (SELECT DISTINCT * FROM service_requests WHERE endpoint = 'play_time') r
    LEFT JOIN daily_play_time d ON d.user_id = r.user_id AND d.play_date = r.as_of_date
    GROUP BY ALL
)
SELECT request_id, user_id,
       CASE WHEN is_exact THEN 'exact' WHEN game_id <> '' THEN 'fallback_all' ELSE 'all' END AS match_kind,
       [g FOR g IN coalesce(all_games, []) IF is_exact IS NOT TRUE OR g.game_id = game_id] AS games
FROM found
