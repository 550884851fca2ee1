"""Layouts of the tables written by the jobs."""

from playtally import schemas
from playtally.schemas import DAILY_KEY, RECORD_POSITION, USER_DAY_KEY
from playtally.sources.keyed_table import TableLayout

# The shared daily table has two extra columns that only some jobs use: the ID of the last applied update, which
# guards against stale updates, and whether the day was closed when it was backfilled.
_VERSION = "last_update_id bigint"
_CLOSED = "is_closed boolean"
DAILY = TableLayout(schemas.DAILY_PLAY_TIME, DAILY_KEY, kept=[_VERSION, _CLOSED])
VERSIONED_DAILY = TableLayout(f"{DAILY.schema}, {_VERSION}", DAILY_KEY, kept=[_CLOSED])
BACKFILLED_DAILY = TableLayout(f"{DAILY.schema}, {_CLOSED}", DAILY_KEY, kept=[_VERSION])

SAVED_STATES = TableLayout(
    f"{schemas.WINDOW_STATES}, play_date date, saved_minutes bigint, distinct_minutes bigint",
    ["state_key", "play_date"],
)
ACTIVITY_MASKS = TableLayout(
    "user_id string, play_date date, mask_hex string, active_minutes bigint",
    USER_DAY_KEY,
)

DECODED_EVENTS = TableLayout(
    f"partition_no int, record_offset bigint, record_time timestamp_ntz, {schemas.PLAY_EVENTS}, record_date date",
    RECORD_POSITION,
    date_column="record_date",
    gather=False,
)
EVENT_ARCHIVE = TableLayout(
    f"{schemas.PLAY_EVENTS}, play_date date",
    ["user_id", "role_id", "game_id", "event_time"],
    gather=False,
)

REJECTED_RECORDS = TableLayout(
    "partition_no int, record_offset bigint, record_key string, record_value string, reason string, record_date date",
    RECORD_POSITION,
    date_column="record_date",
)
REJECTED_UPDATES = TableLayout(schemas.DAILY_UPDATES, ["update_id"])
INVALID_REQUESTS = TableLayout(
    schemas.SERVICE_REQUESTS, ["request_id"], date_column="as_of_date"
)
UNREADABLE_STATES = TableLayout(
    f"{schemas.WINDOW_STATES}, play_date date", ["change_id"]
)

# Cache entries from the streaming processor also store their update ID, so stale updates cannot overwrite them.
_UPDATE_ID = "update_id bigint"
_WRITTEN = "written_minutes bigint"
CACHE = TableLayout(
    f"{schemas.CACHE_ENTRIES}, key_date date", ["cache_key"], date_column="key_date"
)
REFRESHED_CACHE = TableLayout(
    f"{CACHE.schema}, {_WRITTEN}", CACHE.key, CACHE.date_column
)
VERSIONED_CACHE = TableLayout(
    f"{CACHE.schema}, {_UPDATE_ID}", CACHE.key, CACHE.date_column
)
ANY_CACHE = TableLayout(
    f"{CACHE.schema}, {_WRITTEN}, {_UPDATE_ID}", CACHE.key, CACHE.date_column
)

PLAY_TIME_ANSWERS = TableLayout(
    "request_id bigint, user_id string, game_id string, distinct_minutes bigint, match_kind string, as_of_date date",
    ["request_id"],
    date_column="as_of_date",
)
TIMESTAMPED_PLAY_TIME_ANSWERS = TableLayout(
    f"{PLAY_TIME_ANSWERS.schema}, requested_at timestamp_ntz",
    PLAY_TIME_ANSWERS.key,
    PLAY_TIME_ANSWERS.date_column,
)
LIMIT_ANSWERS = TableLayout(
    "request_id bigint, user_id string, game_id string, as_of_date date, "
    "current_game_time bigint, total_play_time bigint, can_play boolean",
    ["request_id"],
    date_column="as_of_date",
)
TIMESTAMPED_LIMIT_ANSWERS = TableLayout(
    f"{LIMIT_ANSWERS.schema}, requested_at timestamp_ntz",
    LIMIT_ANSWERS.key,
    LIMIT_ANSWERS.date_column,
)
BLOCK_LIST = TableLayout(
    "user_id string, play_date date, total_play_time bigint, all_games_blocked boolean, games_at_limit array<string>",
    USER_DAY_KEY,
)
USER_TOTALS = TableLayout(
    "user_id string, play_date date, total_play_time bigint, games_at_limit bigint, "
    "all_games_blocked boolean, last_update_id bigint",
    USER_DAY_KEY,
)
LIMIT_ALERTS = TableLayout(
    "user_id string, play_date date, limit_kind string, game_id string, reached_at timestamp_ntz",
    [*USER_DAY_KEY, "limit_kind", "game_id"],
)
DENIAL_RATES = TableLayout(
    "hour_start timestamp_ntz, game_id string, requests bigint, at_game_limit bigint, at_total_limit bigint, "
    "denied bigint, denial_rate double, request_date date",
    ["hour_start", "game_id"],
    date_column="request_date",
)
EVALUATED_CHECKS = TableLayout(
    "request_id bigint, hour_start timestamp_ntz, game_id string, current_game_time bigint, total_play_time bigint, "
    "request_date date",
    ["hour_start", "request_id"],
    date_column="request_date",
)
PLAY_AFTER_CHECKS = TableLayout(
    "request_id bigint, user_id string, game_id string, event_time timestamp_ntz, delay_ms bigint, play_date date",
    ["request_id", "event_time"],
    gather=False,
)
LIVE_PLAYERS = TableLayout(
    "game_id string, window_start timestamp_ntz, window_end timestamp_ntz, players bigint, "
    "player_minutes bigint, window_date date",
    ["game_id", "window_start"],
    date_column="window_date",
)

# Append-only logs that streams write and read back. Readers merge duplicates, so replaying an append is safe.
ACTIVE_HOURS_LOG = TableLayout(
    "user_id string, game_id string, play_date date, hour int, word bigint",
    ["hour", "game_id"],
)
MINUTE_STARTS_LOG = TableLayout(
    "user_id string, game_id string, play_date date, beginnings array<timestamp_ntz>",
    DAILY_KEY,
)
UPDATES_LOG = TableLayout(
    "user_id string, game_id string, play_date date, emitted_at timestamp_ntz, update_id bigint, "
    "distinct_minutes bigint",
    DAILY_KEY,
)
CHECKS_LOG = TableLayout(
    "request_id bigint, user_id string, game_id string, requested_at timestamp_ntz, request_date date",
    ["requested_at"],
    date_column="request_date",
)
EVENTS_LOG = TableLayout(
    "user_id string, game_id string, event_time timestamp_ntz, play_date date",
    ["event_time"],
    gather=False,
)
COUNTED_MINUTES_LOG = TableLayout(
    "user_id string, game_id string, play_date date, mask array<bigint>, batch_id bigint",
    DAILY_KEY,
)
