"""Tests for query plan properties that only matter on a cluster, with thresholds scaled down for small datasets."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtally import schemas
from playtally.models import automation
from playtally.operators import (
    as_of,
    cache,
    enforcement,
    limit_checks,
    limit_effects,
    lookup,
    minutes,
)
from playtally.plans import inputs, reports, topic
from playtally.sources import scratch
from tests.support import (
    DAY_1,
    make_daily_row,
    event,
    create_dataframe,
    datetime_at,
    get_physical_plan,
)

ROWS, USERS, TASKS = 90_000, 3_000, 64


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and many small, uncoalesced shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def make_skewed_df(spark, *column_exprs):
    """Build a skewed DataFrame in which the last third of the rows share one user, game and date."""
    user_expr = f"if(id >= {ROWS * 2 // 3}, '0', string(id % {USERS})) AS user_id"
    return (
        spark.range(ROWS)
        .repartition(16)
        .selectExpr(user_expr, "'g1' AS game_id", *column_exprs)
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "operator",
    [
        limit_checks.answer_from_table,
        lookup.look_up,
        lookup.responses,
        lambda requests_df, daily_df: cache.with_cached_minutes(
            requests_df, cache.build_warmup_entries(daily_df, F.localtimestamp())
        ),
        lambda requests_df, daily_df: limit_checks.answer_from_events(
            requests_df, daily_df.withColumn("event_time", daily_df.window_start)
        ),
    ],
    ids=["limit checks", "play time", "responses", "cache", "at request time"],
)
def test_request_lookups_avoid_skew_on_hot_user(cluster, operator):
    requests_df = make_skewed_df(
        cluster,
        "xxhash64(id) AS request_id",
        f"DATE '{DAY_1}' AS as_of_date",
        "localtimestamp() AS requested_at",
    )
    daily_df = create_dataframe(
        cluster,
        schemas.DAILY_PLAY_TIME,
        [make_daily_row(1, str(user)) for user in range(USERS)],
    )

    assert get_max_partition_share(operator(requests_df, daily_df)) < 0.1


def make_timestamp_expr(step_us, alias):
    return f"TIMESTAMP_NTZ '{DAY_1} 00:00' + id * {step_us} * INTERVAL '0.000001' SECOND AS {alias}"


def test_check_event_join_avoids_skew_on_hot_user_game_and_time_bucket(cluster):
    requests_df = make_skewed_df(
        cluster, "id AS request_id", make_timestamp_expr(1, "requested_at")
    )
    events_df = create_dataframe(
        cluster,
        schemas.PLAY_EVENTS,
        [event(datetime_at(DAY_1, "00:05"), str(user)) for user in range(USERS)],
    )

    assert (
        get_max_partition_share(
            enforcement.join_events_after_checks(requests_df, events_df)
        )
        < 0.1
    )


def test_event_gap_comparison_avoids_skew_on_hot_hour(cluster):
    assert (
        get_max_partition_share(
            automation.flag_timed_events(
                make_skewed_df(cluster, make_timestamp_expr(120_000, "event_time"))
            )
        )
        < 0.1
    )


def test_as_of_cache_lookup_avoids_skew_on_hot_key(cluster):
    requests_df = make_skewed_df(
        cluster, "id AS request_id", make_timestamp_expr(10_000, "requested_at")
    )
    writes_df = make_skewed_df(
        cluster, "id AS value", make_timestamp_expr(10_000, "at")
    )

    assert (
        get_max_partition_share(
            as_of.highest_before(requests_df, writes_df, ["user_id", "game_id"])
        )
        < 0.1
    )


def test_next_game_lookup_uses_skew_join_without_fan_out_or_window(cluster):
    events_df = make_skewed_df(
        cluster, make_timestamp_expr(500_000, "event_time")
    ).withColumn("game_id", F.second("event_time") % 3)

    next_game_df = limit_effects.next_game_after_limit(events_df)

    assert len(next_game_df.collect()) == 3
    assert "skew=true" in get_physical_plan(next_game_df)
    assert "Window" not in get_physical_plan(next_game_df)


@pytest.mark.parametrize("operator", [limit_checks.answer_from_table, lookup.look_up])
def test_daily_table_lookup_uses_one_scan_per_input_and_one_join(
    spark, data_dirs, operator
):
    plan = get_physical_plan(
        operator(
            *(
                read(spark, data_dirs["awkward"])
                for read in (inputs.limit_checks, inputs.daily)
            )
        )
    )

    assert len(re.findall("FileScan", plan)) == 2
    assert len(re.findall(r"\w+Join ", plan)) == 1


def test_partition_health_does_not_shuffle_payloads(spark, data_dirs):
    exchanges = re.findall(
        "Exchange .*",
        get_physical_plan(topic.topic_partition_health(spark, data_dirs["awkward"])),
    )

    assert exchanges
    assert not any("record_value" in exchange for exchange in exchanges)


def test_partition_health_shuffles_by_digest_once_to_spread_hot_keys(spark, data_dirs):
    exchanges = re.findall(
        "Exchange .*",
        get_physical_plan(topic.topic_partition_health(spark, data_dirs["awkward"])),
    )

    assert ["digest" in exchange for exchange in exchanges] == [False, False, True]


def test_daily_minutes_uses_partial_aggregation_one_shuffle_and_column_pruning(
    spark, data_dirs
):
    plan = get_physical_plan(
        minutes.compute_daily_minutes(
            inputs.read_play_events(spark, data_dirs["awkward"])
        )
    )

    assert re.findall(r"- (\w*Aggregate|Exchange|Sort)", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert (
        "ReadSchema: struct<user_id:string,game_id:string,event_time:timestamp_ntz>"
        in plan
    )


def test_top_players_applies_partial_group_limit_before_shuffle(spark, data_dirs):
    plan = get_physical_plan(reports.top_players_per_game(spark, data_dirs["awkward"]))

    assert re.search("WindowGroupLimit .* Partial", plan)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(
        spark.range(1, numPartitions=1), "trial"
    ).inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(fake_spark)
