WITH days AS (
    SELECT user_id, play_date, date_trunc('week', play_date)::DATE AS week,
           max(distinct_minutes) >= 60 OR sum(distinct_minutes) >= 120 AS reached
    FROM daily_play_time
    WHERE distinct_minutes > 0
    GROUP BY user_id, play_date
), users AS (
    SELECT user_id, week AS cohort_week, bool_or(reached) AS reached_limit
    FROM days
    GROUP BY user_id, week
    QUALIFY week = min(week) OVER (PARTITION BY user_id)
), user_weeks AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM days) - cohort_week) // 7))::INTEGER AS week_no
    FROM users
)
SELECT cohort_week, reached_limit, week_no, count(*) AS cohort_users, count(a.user_id) AS active_users,
       count(a.user_id) / count(*) AS retention
FROM user_weeks u
LEFT JOIN (SELECT DISTINCT user_id, week FROM days) a ON a.user_id = u.user_id AND a.week = cohort_week + 7 * week_no
GROUP BY ALL
