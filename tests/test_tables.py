"""Tests that table writes are atomic and idempotent, and never delete another run's files."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from streamtable.sources.catalog import create_table_as
from streamtable.sources.keyed_tables import KeyedTable
from streamtable.sources.tables import COMPACT_AFTER, BatchId, Table, TableSpec
from tests.building import make_df
from tests.comparing import assert_rows, list_data_files

SPEC = TableSpec({"id": "int", "note": "string", "day": "string"}, ("id",), ("day",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SPEC.columns, values)


def test_reopening_preserves_rows_and_string_partition_values(namespace, rows):
    values = [(1, "a", "01"), (2, "b", None), (3, "c", "a/b=c %41*")]
    namespace.table("t", SPEC).append(rows(*values))
    table = namespace.table("t", SPEC)
    assert_rows(table.read(), values)
    assert table.partitions() == {("01",), (None,), ("a/b=c %41*",)}
    assert_rows(table.read([(None,)]), [values[1]])


def test_reopening_with_mismatched_spec_raises(namespace):
    namespace.table("t", SPEC)
    with pytest.raises(ValueError, match="another layout"):
        namespace.table("t", TableSpec({"id": "bigint"}))


def test_batch_append_is_idempotent_per_writer(namespace, rows):
    namespace.table("t", SPEC).append(rows((1, "first", "01")), BatchId("a", 0))
    table = namespace.table("t", SPEC)
    assert_rows(
        table.append(rows((1, "again", "01")), BatchId("a", 0)).read(),
        [(1, "first", "01")],
    )
    table.append(rows((2, "other", "01")), BatchId("b", 0))
    assert_rows(table.read().select("note"), [("first",), ("other",)])


def test_failed_rewrite_leaves_table_unchanged(namespace, rows):
    table = namespace.table("t", SPEC)
    table.append(rows((1, "a", "01"), (2, "b", "02")))
    failing_expr = when(col("id") == 2, raise_error(lit("lost"))).otherwise("new")
    with pytest.raises(PySparkException):
        table.rewrite(lambda df: df.withColumn("note", failing_expr))
    assert_rows(namespace.table("t", SPEC).read(), [(1, "a", "01"), (2, "b", "02")])


def test_rewrite_fails_on_concurrent_upsert(namespace, rows):
    table = namespace.keyed_table("t", SPEC)
    other_writer = namespace.keyed_table("t", SPEC)
    table.upsert(rows((1, "old", "01")))

    def upsert_concurrently(df):
        other_writer.upsert(rows((1, "new", "01")))
        return df

    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(upsert_concurrently)
    assert_rows(table.read(), [(1, "new", "01")])


def test_rewrite_fails_when_concurrent_rewrite_commits_first(namespace, rows):
    table = namespace.table("t", SPEC)
    other_writer = namespace.table("t", SPEC)
    table.append(rows((1, "old", "01")))

    def rewrite_concurrently(df):
        other_writer.rewrite(
            lambda other_df: other_df.withColumn("note", lit("winner"))
        )
        return df

    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(rewrite_concurrently)
    assert_rows(table.read(), [(1, "winner", "01")])


def test_reclaim_deletes_own_files_and_only_lists_those_of_other_runs(namespace, rows):
    previous_writer = namespace.table("t", SPEC)
    previous_writer.append(rows((1, "theirs", "01")))
    previous_files = list_data_files(previous_writer.path)
    table = namespace.table("t", SPEC)
    table.append(rows((2, "ours", "01")))
    table.rewrite(lambda df: df.filter("false"))
    obsolete_dirs = [Path(path.removeprefix("file:")) for path in table.reclaim()]
    assert list_data_files(table.path) == previous_files
    assert obsolete_dirs == [path.parent for path in previous_files]
    assert table.read().isEmpty()


def test_append_new_deduplicates_by_key(namespace, rows):
    table = namespace.table("t", SPEC)
    table.append_new(rows((1, "a", "01"), (1, "a", "01"), (2, "b", None)))
    assert_rows(
        table.append_new(rows((2, "b", None), (3, "c", None))).read(), [(3, "c", None)]
    )
    assert_rows(table.read().select("id"), [(1,), (2,), (3,)])


def test_appends_limit_directory_count_without_listing_catalog_partitions(
    spark, namespace, rows
):
    table = namespace.table("t", SPEC, in_catalog=True)
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        for batch_no in range(60):
            table.append(rows((batch_no, "", "01")), BatchId("stream", batch_no))
    assert not any("SHOW PARTITIONS" in call.args[0] for call in sql_spy.call_args_list)
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) <= COMPACT_AFTER
    )
    assert_rows(spark.table(namespace.sql_name("t")).select("id"), zip(range(60)))


def test_compaction_skips_large_base_files_and_preserves_tombstones(
    spark, namespace, rows
):
    table = KeyedTable(spark, namespace.location("t"), SPEC, compact_after=3)
    table.upsert(rows(*[(n, str(n), "01") for n in range(5000)]))
    base_files = set(table.read().inputFiles())
    for row_id in range(4):
        table.upsert(rows((9, "new", "01")), replacing=rows((row_id, None, "01")))
    assert (
        len({Path(file).parent for file in set(table.read().inputFiles()) ^ base_files})
        == 1
    )
    assert_rows(table.read().filter("id < 10").select("note"), zip([*"45678", "new"]))


def test_compaction_limits_small_file_count(spark, namespace, rows):
    table = Table(spark, namespace.location("t"), SPEC, compact_after=3)
    for batch_no in range(10):
        table.append_new(
            rows((0, "", "01"), (batch_no, "", "01")), BatchId("stream", batch_no)
        )
    assert_rows(table.read().select("id"), zip(range(10)))
    assert len(table.read().inputFiles()) <= 3
    assert len(list_data_files(table.path)) <= 6


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upsert_and_delete_results_match_with_and_without_compaction(
    spark, namespace, rows, compact_after
):
    table = KeyedTable(spark, namespace.location("t"), SPEC, compact_after)
    table.upsert(rows((1, "a", "01"), (2, "b", "01"), (3, "c", "02")))
    table.upsert(rows((1, None, "01")), replacing=table.read([("01",)]))
    assert_rows(table.read(), [(1, None, "01"), (3, "c", "02")])
    table.upsert(rows((2, "back", "01")), replacing=rows((3, "c", "02")))
    assert_rows(table.read(), [(1, None, "01"), (2, "back", "01")])
    assert table.read_with_version().count() == (2 if compact_after == 2 else 8)


def test_catalog_table_reflects_appends_and_rewrites(spark, namespace):
    spec = TableSpec({"id": "int", "day": "date"}, partition_by=("day",))
    values = [(1, date(2024, 2, 1)), (2, date(2024, 2, 2)), (3, None)]
    namespace.table("t", spec).append(make_df(spark, spec.columns, values[:1]))
    table = namespace.table("t", spec, in_catalog=True)
    from_clause = f"FROM {namespace.sql_name('t')}"
    table.append(make_df(spark, spec.columns, values[1:]))
    assert_rows(spark.sql(f"SELECT id, day {from_clause}"), values)
    files = list_data_files(table.path)
    table.rewrite(lambda df: df.filter("id = 2"))
    assert_rows(spark.sql(f"SELECT id, day {from_clause}"), [values[1]])
    assert files < list_data_files(table.path)


def test_conflicting_catalog_name_or_location_raises(spark, namespace):
    name = namespace.sql_name("taken")
    create_table_as(spark, name, "SELECT 1 AS id", namespace.location("taken"))
    with pytest.raises(ValueError, match="another table"):
        Table(spark, namespace.location("t"), SPEC, sql_name=name)
    with pytest.raises(AnalysisException):
        create_table_as(spark, name, "SELECT 2 AS id", namespace.location("elsewhere"))
    with pytest.raises(FileExistsError):
        create_table_as(
            spark, f"{name}_2", "SELECT 2 AS id", namespace.location("taken")
        )
    assert_rows(spark.table(name), [(1,)])
