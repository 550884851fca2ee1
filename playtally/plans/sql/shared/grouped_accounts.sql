-- Every user with the first user that a chain of shared characters leads to.
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, game_id, role_id
    FROM play_events
    WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND event_time IS NOT NULL
), sharing AS (
    SELECT user_id, min(user_id) OVER same_character AS first_user
    FROM uses
    WHERE role_id <> ''
    WINDOW same_character AS (PARTITION BY game_id, role_id)
    QUALIFY count(*) OVER same_character > 1
), links AS (
    SELECT user_id AS a, first_user AS b FROM sharing UNION SELECT first_user, user_id FROM sharing
), reach AS (
    SELECT DISTINCT user_id, user_id AS other FROM uses
    UNION
    SELECT user_id, b FROM reach JOIN links ON a = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM sharing s WHERE s.user_id = reach.user_id) AS shared_roles
FROM reach
GROUP BY user_id
