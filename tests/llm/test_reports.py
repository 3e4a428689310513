"""Tests for the reports on a sample corpus and for scratch storage cleanup."""

from functools import partial
from pathlib import Path

import duckdb
import pytest

from tests.support import assert_same_rows
from tiffin.llm import queries
from tiffin.llm.corpus import read_table
from tiffin.llm.scratch import Scratch, store
from tiffin.session import run_concurrently


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.archive_round_trip,
    ],
)
def test_report_matches_sql_definition(spark, medium_feeds, report):
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        conn.read_parquet(f"{medium_feeds}/{table}.parquet").create_view(table)
    expected = conn.sql(queries.build_definition_sql(report.__name__)).to_arrow_table()
    actual = report(spark, medium_feeds).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (queries.source_mix, "documents"),
        (queries.language_model_scores, "documents"),
        (queries.embedding_duplicates, "embeddings"),
        (queries.shingle_duplicates, "documents"),
        (queries.personal_data, "documents"),
        (queries.document_quality, "documents"),
        (queries.shard_layout, "documents"),
    ],
)
def test_report_returns_one_row_per_input_row(spark, small_feeds, report, table):
    ids = [
        sorted(row[0] for row in df.collect())
        for df in (report(spark, small_feeds), read_table(spark, small_feeds, table))
    ]
    assert ids[0] == ids[1]


def test_scratch_tables_are_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        file = Path(scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        raise ZeroDivisionError
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_concurrent_writes_restore_session_config(spark):
    before = spark.conf.getAll.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false"
    )
    run_concurrently(
        spark,
        {str(size): partial(store, spark.range(size)) for size in (1, 10**4, 10**6)},
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )
