WITH weeks AS (
    SELECT game_id, date_trunc('week', play_date)::DATE AS week_start, user_id,
           sum(distinct_minutes)::BIGINT AS week_minutes, count(*) FILTER (distinct_minutes >= 60) AS days_at_limit
    FROM daily_play_time
    GROUP BY ALL
)
SELECT game_id, week_start,
       row_number() OVER (PARTITION BY game_id, week_start ORDER BY week_minutes DESC, user_id)::INTEGER AS place,
       user_id, week_minutes, days_at_limit
FROM weeks
WHERE week_minutes > 0
QUALIFY place <= 10
