-- Every different row of the state log; minutes is null unless its value is an array of valid minutes.
SELECT * EXCLUDE (members),
       CASE WHEN coalesce(list_max(members), 0) <= 1439 THEN list_sort(list_distinct(members)) END AS minutes
FROM (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(minutes_json, '\s*\[\s*((0|[1-9]\d{0,3})\s*(,\s*(0|[1-9]\d{0,3})\s*)*)?\]\s*')
                THEN minutes_json::JSON::INTEGER[] END AS members
    FROM window_states
)
