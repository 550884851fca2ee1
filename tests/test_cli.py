import json
from datetime import timedelta

import pytest

from playtally import cli
from playtally.sources.daily_store import read_daily_table
from playtally.sources.database import create_embedded_database
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_daily_row,
    event,
    datetime_at,
    make_record,
    make_request,
)


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.run(spark, cli.parse_args([command, *flags]))

    return run_command


@pytest.mark.parametrize("command", cli.BATCH_JOBS | cli.STREAMS | cli.QUERIES)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_args([command, "--help"])

    assert exc_info.value.code == 0
    assert f"usage: playtally {command}" in capsys.readouterr().out


def test_stream_requires_checkpoint_location(run, capsys):
    with pytest.raises(SystemExit):
        run("final-processor", topic="topic", table="table")

    assert "--progress" in capsys.readouterr().err


def test_zero_limit_is_a_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("export-block-list", table="table", output="output", daily_limit=0)

    assert "at least one minute" in capsys.readouterr().err


def test_published_events_are_reflected_in_query_results(run, at, capsys):
    events_path = at.add(
        "play_events",
        [
            event(datetime_at(DAY_1) + timedelta(minutes=minute))
            for minute in [*range(45), 2_000]
        ],
    )
    query_options = {
        "table": at("daily"),
        "user_id": "u1",
        "game_id": "g1",
        "day": DAY_1,
    }

    run("publish", events=events_path, topic=at("topic"))
    run(
        "final-processor", topic=at("topic"), table=at("daily"), progress=at("progress")
    )
    run("play-time", **query_options)
    run("can-play", **query_options)
    run("can-play", **query_options, game_limit=45)

    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {"user_id": "u1", "game_id": "g1", "distinct_minutes": 45},
        {
            "user_id": "u1",
            "current_game_time": 45,
            "total_play_time": 45,
            "can_play": True,
        },
        {
            "user_id": "u1",
            "current_game_time": 45,
            "total_play_time": 45,
            "can_play": False,
        },
    ]


def test_reconciliation_differences_match_final_processor_open_days(spark, run, at):
    topic_path = at.add(
        "topic_records",
        [
            make_record(1, datetime_at(DAY_1)),
            make_record(2, datetime_at(DAY_2, "10:00")),
        ],
    )
    run(
        "load",
        history=at.add("daily_play_time", [make_daily_row(0, day=DAY_2)]),
        table=at("daily"),
    )
    run("final-processor", topic=topic_path, table=at("daily"), progress=at("progress"))

    run("reconcile", topic=topic_path, table=at("daily"), output=at("differences"))
    run("export-open-days", progress=at("progress"), output=at("open"))

    assert to_multiset(spark.read.parquet(at("differences"))) == to_multiset(
        [("u1", "g1", DAY_2, 0, 1, "stored_lower")]
    )
    assert to_multiset(spark.read.parquet(at("open"))) == to_multiset(
        [("u1", "g1", DAY_2, [1020], 1)]
    )


def test_full_pipeline_can_be_rerun_as_new_records_arrive(spark, run, at):
    history_path = at.add(
        "daily_play_time", [make_daily_row(70), make_daily_row(5, game="g2")]
    )
    requests_path = at.add("service_requests", [make_request(1, "restriction")])

    steps = {
        "first": (1, [make_record(1, datetime_at(DAY_1))]),
        "again": (1, []),
        "more": (2, [make_record(2, datetime_at(DAY_1, "00:01"))]),
    }
    for step, (expected_minutes, new_records) in steps.items():
        topic_path = at.add("topic_records", new_records)
        run(
            "topic-to-answers",
            topic=topic_path,
            history=history_path,
            requests=requests_path,
            output=at("all"),
        )
        run("export", table=at("all/answers"), kind="limit_answers", output=at(step))

        answers_df = spark.read.parquet(at(step)).select(
            "current_game_time", "total_play_time"
        )
        assert to_multiset(answers_df) == to_multiset(
            [(expected_minutes, expected_minutes + 5)]
        )


def test_database_options_are_read_from_file(spark, run, at):
    url = create_embedded_database(spark)
    (at.folder / "options.json").write_text(
        '{"dbtable": "minutes", "numPartitions": 2}'
    )

    run(
        "load",
        history=at.add("daily_play_time", [make_daily_row(5)]),
        table=url,
        database_options=at("options.json"),
    )

    assert to_multiset(
        read_daily_table(spark, url, options={"dbtable": "minutes"})
    ) == to_multiset([make_daily_row(5)])


def test_runs_query_by_name(spark, run, data_dirs, at):
    run("query", name="limit_what_if", data_dir=data_dirs["awkward"], output=at("rows"))

    assert spark.read.parquet(at("rows")).count() == 16
    with pytest.raises(ValueError, match="limit_what_if"):
        run("query", name="unknown", data_dir=data_dirs["awkward"], output=at("none"))
