from dataclasses import asdict, replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from cartlake.errors import AuditError, IncompleteOutputError, SchemaMismatchError
from cartlake.operators.row_changes import read_changes_since
from cartlake.sources import exports, files, scratch, zones
from cartlake.sources.retention import superseded_folders
from cartlake.sources.tables import MONEY, ORDER_ITEMS, SELLERS, Table, Tables
from cartlake.sources.versioned import NULL_PARTITION, VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.disk import get_parquet_mtimes, write_landing_csv
from tests.support.tables import make_dataframe
from tests.support.work import measured

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def make_monthly_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, month date")


def refuse(_):
    raise AuditError("refused by the test")


def test_publish_replaces_previous_version(spark, lake):
    path = lake.delivery("table")
    zones.publish_delivery(
        make_monthly_df(spark, (1, JANUARY), (2, FEBRUARY)), path, ["month"]
    )
    zones.publish_delivery(make_monthly_df(spark, (3, JANUARY)), path, ["month"])
    assert zones.read_table(spark, path).collect() == [(3, JANUARY)]
    assert [file.parent.name for file in get_parquet_mtimes(path)] == [
        "month=2023-01-01"
    ]


def test_publish_supersedes_but_retains_versions_from_other_runs(spark, lake):
    path = lake.delivery("table")
    make_monthly_df(spark, (1, JANUARY)).write.parquet(f"{path}/edition-000001")
    mtimes_before = get_parquet_mtimes(path)
    zones.publish_delivery(make_monthly_df(spark, (2, JANUARY)), path)
    assert zones.read_table(spark, path).collect() == [(2, JANUARY)]
    assert mtimes_before.items() < get_parquet_mtimes(path).items()
    assert list(superseded_folders(spark, lake)) == [f"{path}/edition-000001"]


@pytest.mark.parametrize("prefixes", [["01001"], [None], []])
def test_partition_column_types_are_preserved(spark, lake, prefixes):
    df = spark.createDataFrame(
        [(1, prefix) for prefix in prefixes], "id int, prefix string"
    )
    zones.write_table(df, lake.clean("table"), ["prefix"])
    stored_df = zones.read_table(spark, lake.clean("table"))
    assert (stored_df.dtypes, stored_df.collect()) == (df.dtypes, df.collect())


def test_version_that_fails_audit_is_not_visible_to_readers(spark, lake):
    path = lake.clean("table")
    with pytest.raises(AuditError):
        zones.write_table(make_monthly_df(spark, (1, JANUARY)), path, check=refuse)
    with pytest.raises(IncompleteOutputError):
        zones.read_table(spark, path)

    zones.write_table(make_monthly_df(spark, (2, JANUARY)), path)
    with pytest.raises(AuditError):
        zones.write_table(make_monthly_df(spark, (3, JANUARY)), path, check=refuse)
    assert zones.read_table(spark, path).collect() == [(2, JANUARY)]


def test_scan_zone_reads_plain_parquet_table(spark, lake):
    make_monthly_df(spark, (1, JANUARY), (2, FEBRUARY)).write.parquet(
        lake.clean("table")
    )
    assert zones.scan_zone(
        spark, lake.clean(), "table", ["id"], "id > 1"
    ).collect() == [(2,)]


def test_export_round_trip_is_lossless(spark, lake):
    ids = [
        "",
        None,
        " padded ",
        'a "quote", a \\',
        "two\nlines",
        "two\r\nlines",
        "#note",
        "😀",
    ]
    ids += ["\\N", '""', "ends in\r"]
    precise_values = {"price": "0.10", "landed_at": "0001-01-01 00:00:00.000001"}
    rows = [{"order_id": order_id, **precise_values} for order_id in ids]
    items_df = make_dataframe(spark, ORDER_ITEMS, rows)
    exports.write_export(items_df, lake.landing)
    assert_same_rows(
        exports.read_export(spark, lake.landing, ORDER_ITEMS), items_df.collect()
    )


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_parallel_single_file_export_matches_coalesced_export(spark, lake, n_rows):
    note = concat(lit('é "two"\nlines, '), "id").alias("note")
    df = spark.range(0, n_rows, 1, 12).select("id", note)
    with measured(spark) as metrics:
        exported_file = Path(exports.export_single_file(df).removeprefix("file:"))
    assert metrics.most_in_a_task == 0
    exports.write_export(df.coalesce(1), lake.landing)
    [coalesced_file] = Path(lake.landing).glob("part-*")
    assert exported_file.read_bytes() == coalesced_file.read_bytes()


@pytest.mark.parametrize("lines", [("id,price", "1,x"), ("id,price", "1"), ("id", "1")])
def test_read_export_rejects_malformed_csv(spark, lake, lines):
    write_landing_csv(lake.landing, "prices", "", 1, *lines)
    with pytest.raises(Exception, match="is no export of prices"):
        exports.read_export(
            spark, lake.landing, Table("prices", {"id": "int", "price": MONEY})
        ).collect()


def test_only_for_job_modifies_session_config(spark, configure):
    key = "spark.sql.codegen.hugeMethodLimit"
    configure({key: "8000"})
    spark.conf.unset(key)
    Tables(spark, "anywhere")
    assert spark.conf.get(key, None) is None
    Tables.for_job(spark, "anywhere")
    assert spark.conf.get(key) == "8000"


def test_check_schema_rejects_mismatched_source(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    spark.range(1).toDF("seller_id").write.parquet(tables.path(SELLERS))
    with pytest.raises(
        SchemaMismatchError, match="seller_id is bigint.*seller_state is missing"
    ):
        tables.check_schema(SELLERS)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, lake):
        table = VersionedTable(spark, lake.clean("table"), "month")
        table.replace(
            make_monthly_df(spark, (1, JANUARY), (2, FEBRUARY), (3, None)),
            notes={"load": 1},
        )
        return table

    def reopened(self, table):
        return VersionedTable(table.spark, table.path, table.partition_by)

    def test_replace_affects_only_specified_or_written_partitions(self, spark, table):
        mtimes_before = get_parquet_mtimes(table.path)
        table.replace(make_monthly_df(spark, (4, JANUARY)), [NULL_PARTITION])
        assert_same_rows(self.reopened(table).read(), [(4, JANUARY), (2, FEBRUARY)])
        assert mtimes_before.items() < get_parquet_mtimes(table.path).items()
        assert table.partitions_changed_since(table.as_of(1)) == {
            "2023-01-01",
            NULL_PARTITION,
        }
        assert table.as_of(1).read().count() == 3
        assert {Path(folder).name for folder in table.superseded_folders()} == {
            "month=2023-01-01",
            f"month={NULL_PARTITION}",
        }

    def test_failed_write_or_audit_preserves_previous_version(self, spark, table):
        failing_df = table.read().withColumn(
            "id", raise_error("lost by the test").cast("int")
        )
        with pytest.raises(Exception, match="lost by the test"):
            table.replace(failing_df, table.partitions, notes={"load": 2})
        with pytest.raises(AuditError):
            table.replace(
                make_monthly_df(spark, (4, JANUARY)), notes={"load": 2}, check=refuse
            )
        assert self.reopened(table).commit.notes == {"load": 1}
        assert_same_rows(self.reopened(table).read().select("id"), [(1,), (2,), (3,)])

    def test_rejects_commit_from_stale_writer(self, spark, table):
        self.reopened(table).replace(make_monthly_df(spark, (4, JANUARY)))
        with pytest.raises(FileExistsError):
            table.replace(make_monthly_df(spark, (5, JANUARY)))

    def test_finds_latest_commit_for_any_log_length(self, table):
        for version in range(2, 19):
            commit = asdict(replace(table.commit, number=version))
            files.create_json(
                table.spark, f"{table.path}/_commits/{version:010d}.json", commit
            )
            assert self.reopened(table).commit.number == version

    def test_schema_evolution_merges_columns_and_rejects_type_changes(
        self, spark, table
    ):
        table.replace(
            spark.createDataFrame([("app", JANUARY)], "channel string, month date")
        )
        expected = [(None, JANUARY, "app"), (2, FEBRUARY, None), (3, None, None)]
        assert_same_rows(self.reopened(table).read(), expected)
        with pytest.raises(SchemaMismatchError, match="id is int, not string"):
            table.replace(
                spark.createDataFrame([("4", JANUARY)], "id string, month date")
            )

    def test_read_changes_falls_back_to_replaced_partitions(self, spark, table):
        table.replace(make_monthly_df(spark, (4, JANUARY)))
        assert_same_rows(
            read_changes_since(table, 1), [(1, JANUARY, -1, 2), (4, JANUARY, 1, 2)]
        )

    def test_truncated_table_preserves_schema(self, spark, table):
        table.replace(make_monthly_df(spark), table.partitions)
        assert (table.read().dtypes, table.read().count()) == (
            make_monthly_df(spark).dtypes,
            0,
        )
