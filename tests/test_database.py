"""Tests for the JDBC table using a Derby database embedded in the Spark session's JVM."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from playtally import schemas
from playtally.sources.daily_store import open_daily_table
from playtally.sources.database import create_embedded_database
from playtally.sources.sql_dialects import get_dialect
from playtally.streaming.processors import final_processor, running_processor
from tests.awkward_tables import USERS
from tests.support import (
    DAY_1,
    to_multiset,
    make_daily_row,
    create_dataframe,
    datetime_at,
    update,
)


@pytest.fixture
def url(spark):
    return create_embedded_database(spark)


def test_ids_and_labels_round_trip_unchanged(spark, url):
    rows = [
        make_daily_row(i, user, user, date(2024, 3, 10), "02:30:00.000001")
        for i, user in enumerate(USERS)
    ]
    table = open_daily_table(spark, url, {"dbtable": "stats.play"})

    table.upsert(
        create_dataframe(
            spark, schemas.DAILY_PLAY_TIME, [(*row[:3], -1, *row[4:]) for row in rows]
        )
    )
    table.upsert(create_dataframe(spark, schemas.DAILY_PLAY_TIME, rows))

    assert to_multiset(table.read()) == to_multiset(rows)


def test_upsert_is_atomic_and_deduplicates_staged_rows(spark, url):
    table = open_daily_table(spark, url)
    table.upsert(create_dataframe(spark, schemas.DAILY_PLAY_TIME, [make_daily_row(1)]))
    changes = [make_daily_row(2), make_daily_row(3, "u2")]

    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        table.upsert(
            create_dataframe(
                spark, schemas.DAILY_PLAY_TIME, [*changes, make_daily_row(None, "u3")]
            )
        )
    assert to_multiset(table.read()) == to_multiset([make_daily_row(1)])

    table.upsert(create_dataframe(spark, schemas.DAILY_PLAY_TIME, changes * 2))
    assert to_multiset(table.read()) == to_multiset(changes)


def test_single_date_read_is_split_across_partitions(spark, url):
    rows = [make_daily_row(1, str(user)) for user in range(400)]
    table = open_daily_table(spark, url)
    table.upsert(create_dataframe(spark, schemas.DAILY_PLAY_TIME, rows))

    day_df = table.read([str(DAY_1)])

    assert to_multiset(day_df) == to_multiset(rows)
    assert max(to_multiset(day_df.select(F.spark_partition_id())).values()) < 50


def test_rejects_unsupported_databases():
    with pytest.raises(ValueError, match="supported"):
        get_dialect("jdbc:other://host/name")
