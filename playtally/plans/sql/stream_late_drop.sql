WITH delivered AS (
    SELECT *, record_time::DATE AS delivery FROM parsed_records WHERE reason IS NULL
), deliveries AS (
    SELECT delivery, max(max(event_time)) OVER () AS seen_at_end,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM delivered
    GROUP BY delivery
)
SELECT user_id, game_id, play_date, count(DISTINCT clock_minute) AS distinct_minutes
FROM delivered
JOIN deliveries USING (delivery)
WHERE (play_date + INTERVAL 86405 SECOND <= seen_before) IS NOT TRUE
  AND play_date + INTERVAL 86405 SECOND <= seen_at_end
GROUP BY ALL
