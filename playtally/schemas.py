"""Schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

TOPIC_RECORDS = (
    "record_offset bigint, partition_no int, topic_name string, record_key string, "
    "record_value string, record_time timestamp_ntz"
)
PLAY_EVENTS = "user_id string, role_id string, game_id string, event_time timestamp_ntz"
DAILY_PLAY_TIME = (
    "user_id string, game_id string, play_date date, distinct_minutes bigint, "
    "window_start timestamp_ntz, window_end timestamp_ntz"
)
DAILY_UPDATES = f"update_id bigint, {DAILY_PLAY_TIME}, emitted_at timestamp_ntz"
SERVICE_REQUESTS = (
    "request_id bigint, endpoint string, user_id string, game_id string, "
    "as_of_date date, requested_at timestamp_ntz"
)
CACHE_ENTRIES = "cache_key string, cache_value string, expires_at timestamp_ntz"
WINDOW_STATES = "change_id bigint, state_key string, window_start timestamp_ntz, minutes_json string"

SCHEMAS_BY_TABLE = {
    "topic_records": TOPIC_RECORDS,
    "play_events": PLAY_EVENTS,
    "daily_play_time": DAILY_PLAY_TIME,
    "daily_updates": DAILY_UPDATES,
    "service_requests": SERVICE_REQUESTS,
    "cache_entries": CACHE_ENTRIES,
    "window_states": WINDOW_STATES,
}

DAILY_KEY = ["user_id", "game_id", "play_date"]
USER_DAY_KEY = ["user_id", "play_date"]
RECORD_POSITION = ["partition_no", "record_offset"]
