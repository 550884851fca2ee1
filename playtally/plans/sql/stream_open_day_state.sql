SELECT user_id, game_id, play_date, list_sort(list(DISTINCT local_minute)) AS minutes,
       count(DISTINCT local_minute) AS distinct_minutes
FROM parsed_records
WHERE reason IS NULL
  AND play_date + INTERVAL 86405 SECOND > (SELECT max(event_time) FROM parsed_records WHERE reason IS NULL)
GROUP BY ALL
