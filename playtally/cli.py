"""Run a job from the command line: ``python -m playtally COMMAND --help`` lists its options.

Each command's options are generated from its job function's signature, so the two stay in sync. Master,
memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or from ``--conf``.
"""

import argparse
import datetime
import inspect
import json
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.text import json_object
from playtally.jobs import (
    daily_table,
    deployment,
    ingest,
    learning,
    one_user,
    service,
    upkeep,
)
from playtally.models.player_risk import Outcome, outcome_named
from playtally.plans.catalog import run_query
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.session import build_session
from playtally.streaming import checks, events, play_time, processors, replay, updates
from playtally.streaming.runtime import ProgressLogger, request_stop, run_flows

BATCH_JOBS = {
    "publish": ingest.publish,
    "decode": ingest.decode_topic,
    "quarantine": ingest.quarantine_topic,
    "backfill": ingest.backfill,
    "add-to-masks": ingest.add_to_masks,
    "take-over-state": ingest.take_over_state,
    "load": daily_table.load,
    "merge-counts": daily_table.merge_counts,
    "upsert-database": daily_table.upsert_into_database,
    "reconcile": daily_table.reconcile,
    "repair": daily_table.repair_late_days,
    "export": upkeep.export_table,
    "export-open-days": processors.export_open_days,
    "replay-by-day": replay.replay_by_day,
    "answer-play-time": service.answer_play_time,
    "answer-limit-checks": service.answer_limit_checks,
    "export-block-list": service.export_block_list,
    "warm-cache": service.warm_cache,
    "refresh-cache": service.refresh_cache,
    "evict-cache": service.evict_expired,
    "topic-to-answers": deployment.topic_to_answers,
    "train-risk": learning.train_risk_model,
    "score-risk": learning.score_users,
    "judge-forecast": learning.judge_forecast,
    "forecast": learning.forecast_next_week,
    "segment-players": learning.segment_players,
    "summarize-players": learning.summarize_players,
    "query": run_query,
    "stop": request_stop,
}
STREAMS = {
    "final-processor": processors.final_processor,
    "running-processor": processors.running_processor,
    "count-updates": processors.log_count_updates,
    "serve-play-time": play_time.serve_play_time,
    "publisher": events.publish_events,
    "archive-events": events.archive_events,
    "limit-alerts": events.raise_limit_alerts,
    "live-players": events.count_live_players,
    "cache-counts": updates.cache_counts,
    "user-totals": updates.maintain_user_totals,
    "answer-check-stream": checks.answer_checks,
    "watch-denials": checks.watch_denials,
    "play-after-checks": checks.match_play_after_checks,
}
QUERIES = {
    "play-time": one_user.play_time,
    "can-play": one_user.can_play,
    "unused-parts": upkeep.unused_parts,
}

_ARGUMENT_PARSERS = {
    int: int,
    datetime.date: datetime.date.fromisoformat,
    datetime.datetime: datetime.datetime.fromisoformat,
    Outcome: outcome_named,
}
_HELP = {
    "topic": "kafka://host:port/topic, or Parquet files of topic records",
    "events": "Parquet files of play events",
    "table": "the daily table",
    "history": "Parquet files of daily rows",
    "updates": "Parquet files of count updates",
    "requests": "Parquet files of the request log",
    "states": "Parquet files of the saved-state log",
    "cache": "a folder of cache entries or, unless the whole cache is copied or evicted, a redis:// URL",
    "new_cache": "folder for the changed copy of the cache",
    "quarantine": "folder for input that cannot be used",
    "state": "folder for the table in which the stream remembers earlier input",
    "output": "folder for the result",
    "kind": "what the table holds, such as daily, cache or limit_answers",
    "outcome": "reached_limit or lapsed",
    "day": "yyyy-MM-dd",
}


def _read_json_options(path: str) -> dict[str, str]:
    return {
        name: str(value)
        for name, value in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "limits":
        subparser.add_argument(
            "--game-limit", type=int, default=DEFAULT_LIMITS.per_game, metavar="MINUTES"
        )
        subparser.add_argument(
            "--daily-limit", type=int, default=DEFAULT_LIMITS.per_day, metavar="MINUTES"
        )
    elif parameter.name == "database_options":
        # A file keeps the password out of process lists and shell histories.
        subparser.add_argument(
            flag,
            type=_read_json_options,
            metavar="FILE",
            help="JSON object of options for a jdbc: URL",
        )
    else:
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS.get(param_type, str),
            help=_HELP.get(parameter.name),
            **kwargs,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Count play time and check daily limits."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (BATCH_JOBS | STREAMS | QUERIES).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        if name in STREAMS:
            subparser.add_argument(
                "--progress",
                required=True,
                help="folder for offsets and state; a rerun resumes",
            )
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="such as '1 minute'; without it, run once",
            )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    return parser


def _register_stop_signals() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(json_object(*df.columns)).collect():
        print(line)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command and its options, exiting with a usage message if they are invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "game_limit" in options:
        try:
            options.limits = Limits(options.game_limit, options.daily_limit)
        except ValueError as error:
            parser.error(str(error))
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    result = options.job(spark, **job_kwargs)
    if options.command in STREAMS:
        run_flows(
            result,
            options.progress,
            options.every,
            _register_stop_signals() if options.every else None,
        )
    elif options.command in QUERIES:
        _print_rows(result)


def main() -> None:
    """Parse the command line and run the command in its own Spark session."""
    options = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    with build_session(f"playtally {options.command}", dict(options.conf)) as spark:
        if options.command in STREAMS:
            spark.streams.addListener(ProgressLogger())
        run(spark, options)
