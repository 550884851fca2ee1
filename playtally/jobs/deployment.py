"""End-to-end job that runs the full pipeline."""

import posixpath

from pyspark.sql import SparkSession

from playtally.jobs.service import answer_limit_checks
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.sources import layouts
from playtally.sources.daily_store import read_daily_table
from playtally.sources.keyed_table import KeyedTable
from playtally.streaming.processors import running_processor
from playtally.streaming.runtime import run_flows


def topic_to_answers(
    spark: SparkSession,
    topic: str,
    history: str,
    requests: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
) -> KeyedTable:
    """Aggregate the topic's backlog into a copy of the history, then answer all limit checks from that table.

    All data is stored under ``output``. Rerunning with the same directory resumes from the last checkpoint.
    History rows are inserted only for missing keys, so they never overwrite counts from the topic.
    """

    def output_path(name: str) -> str:
        return posixpath.join(output, name)

    KeyedTable(spark, output_path("daily"), layouts.DAILY).insert_new(
        read_daily_table(spark, history)
    )
    run_flows(
        running_processor(
            spark,
            topic,
            output_path("daily"),
            quarantine=output_path("rejected_records"),
        ),
        output_path("progress"),
    )
    return answer_limit_checks(
        spark,
        requests,
        output_path("daily"),
        output_path("answers"),
        output_path("invalid_requests"),
        limits,
    )
