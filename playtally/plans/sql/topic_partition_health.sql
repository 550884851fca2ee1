WITH records AS (
    SELECT *, date_trunc('hour', record_time) AS hour_start,
           record_offset > min(record_offset) OVER (PARTITION BY partition_no, record_key, record_value, record_time)
               AS is_retry,
           count(record_key) OVER (PARTITION BY partition_no, date_trunc('hour', record_time), record_key)
               AS key_records
    FROM (SELECT *, count(*) AS deliveries FROM topic_records GROUP BY ALL)
)
SELECT partition_no, hour_start, sum(deliveries)::BIGINT AS delivered_rows, count(*) AS records,
       count(*) FILTER (is_retry) AS retried_records, count(*) FILTER (record_key IS NULL) AS keyless_records,
       coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes, max(key_records) AS top_key_records
FROM records
GROUP BY ALL
