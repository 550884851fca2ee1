import pytest
from pyspark.sql import functions as F

from playtally import schemas
from playtally.jobs.upkeep import unused_parts
from playtally.sources import layouts, parts
from playtally.sources.keyed_table import KeyedTable
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_daily_row,
    create_dataframe,
    update,
)

STORED_ROWS = [
    make_daily_row(10),
    make_daily_row(20, "u2"),
    make_daily_row(30, day=DAY_2),
]


def rows(spark, *daily_rows):
    return create_dataframe(spark, schemas.DAILY_PLAY_TIME, daily_rows)


def test_single_row_upsert_write_size_is_independent_of_partition_size(spark, at):
    def measure_upsert_bytes(table_name, row_count):
        table = KeyedTable(spark, at(table_name), layouts.DAILY)
        initial_df = rows(spark, make_daily_row(1)).withColumn(
            "user_id", F.explode(F.sequence(F.lit(1), F.lit(row_count)))
        )
        table.upsert(initial_df.withColumn("user_id", F.concat(F.lit("u"), "user_id")))
        files_before = at.data_files(table_name)
        table.upsert(rows(spark, make_daily_row(5)), update=["distinct_minutes"])
        assert to_multiset(
            table.read().groupBy("distinct_minutes").count()
        ) == to_multiset([(1, row_count - 1), (5, 1)])
        assert files_before.items() <= at.data_files(table_name).items()
        return sum(
            path.stat().st_size
            for path in at.data_files(table_name).keys() - files_before.keys()
        )

    assert measure_upsert_bytes("small", 2) == measure_upsert_bytes("large", 100_000)


def test_files_from_other_writers_and_runs_are_read_and_never_deleted(
    spark, at, monkeypatch
):
    rows(spark, *STORED_ROWS).write.partitionBy("play_date").parquet(at("daily"))
    other_run_path = at(
        f"daily/play_date={DAY_1}/part={parts.Part(1, 1, True, 'other').label}"
    )
    rows(spark, make_daily_row(11)).drop("play_date").write.parquet(other_run_path)
    table = KeyedTable(spark, at("daily"), layouts.DAILY)
    files_before = at.data_files("daily")
    monkeypatch.setattr(parts, "MAX_PARTS", 1)

    for minutes in range(3):
        table.upsert(rows(spark, make_daily_row(minutes, "u3")))

    assert to_multiset(table.read()) == to_multiset(
        [make_daily_row(11), *STORED_ROWS[1:], make_daily_row(2, "u3")]
    )
    assert files_before.items() <= at.data_files("daily").items()
    assert (other_run_path,) in to_multiset(unused_parts(spark, at("daily")))
