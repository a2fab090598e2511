from datetime import date
from pathlib import Path

import pytest

from cartlake.errors import IncompleteOutputError
from cartlake.plans.cataloging import register_delivered_table
from cartlake.plans.serving import ServedTable
from cartlake.sources import catalog
from cartlake.sources.editions import current_edition
from cartlake.sources.versioned import VersionedTable
from cartlake.sources.zones import publish_delivery, write_table
from tests.support.compare import assert_same_rows
from tests.support.disk import get_parquet_mtimes, write_landing_csv


def write_first_batch(spark, lake):
    df = spark.createDataFrame([(1, 2.5, 1)], "id bigint, amount double, batch int")
    write_table(df, lake.delivery("sales"), ["batch"])


def write_second_batch(spark, lake):
    df = spark.createDataFrame([(2, "app")], "id bigint, channel string")
    df.write.parquet(current_edition(spark, lake.delivery("sales")) + "/batch=2")


def test_discover_schema_merges_added_and_dropped_columns(spark, lake):
    write_first_batch(spark, lake)
    write_second_batch(spark, lake)
    assert catalog.discover_schema(spark, lake.delivery("sales")).collect() == [
        ("id", 1, "bigint", False, 2),
        ("amount", 2, "double", False, 1),
        ("channel", 3, "string", False, 1),
        ("batch", 4, "int", True, 2),
    ]


def test_discover_schema_infers_csv_column_types(spark, lake):
    write_landing_csv(
        lake.landing,
        "sales",
        "day=2023-01-01",
        1,
        "id,note,zip_code_prefix",
        '1,"a',
        'b",01001',
        "2,,",
    )
    assert catalog.discover_schema(spark, f"{lake.landing}/sales", "csv").collect() == [
        ("id", 1, "bigint", False, 2),
        ("note", 2, "string", False, 1),
        ("zip_code_prefix", 3, "string", False, 1),
        ("day", 4, "date", True, 2),
    ]


def test_reregistering_adds_new_partitions_and_columns(spark, lake):
    write_first_batch(spark, lake)
    name = register_delivered_table(spark, lake, "sales")
    assert spark.table(name).collect() == [(1, 2.5, 1)]
    write_second_batch(spark, lake)
    register_delivered_table(spark, lake, "sales")
    assert_same_rows(spark.table(name), [(1, 2.5, None, 1), (2, None, "app", 2)])


def test_reregistering_unchanged_directory_preserves_catalog_entry(spark, lake):
    write_first_batch(spark, lake)
    name = register_delivered_table(spark, lake, "sales")
    spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ('team' = 'kept')")
    tables_before = spark.catalog.listTables(lake.database)
    register_delivered_table(spark, lake, "sales")
    assert spark.catalog.listTables(lake.database) == tables_before
    assert spark.sql(f"SHOW TBLPROPERTIES {name} ('team')").first().value == "kept"


def test_refresh_reads_only_new_partitions(spark, lake):
    write_first_batch(spark, lake)
    name = register_delivered_table(spark, lake, "sales")
    for file in get_parquet_mtimes(lake.delivery()):
        file.write_text("corrupted for the test")
    write_second_batch(spark, lake)
    register_delivered_table(spark, lake, "sales")
    assert spark.table(name).filter("batch = 2").collect() == [(2, None, "app", 2)]


@pytest.mark.parametrize(
    ("prefix", "is_recorded"), [("01001", True), ("11001", True), ("01001", False)]
)
def test_string_partition_columns_keep_their_type(spark, lake, prefix, is_recorded):
    df = spark.createDataFrame(
        [(1, prefix, "a/b"), (2, None, "%")], "id int, prefix string, tag string"
    )
    if is_recorded:
        write_table(df, lake.delivery("areas"), ["prefix", "tag"])
    else:
        df.write.partitionBy("prefix", "tag").parquet(lake.delivery("areas"))
    for _ in range(2):
        assert_same_rows(
            spark.table(register_delivered_table(spark, lake, "areas")), df.collect()
        )


def test_reregistering_switches_editions_atomically(spark, lake, monkeypatch):
    old, new = ({(n, n % 3) for n in range(start, start + 6)} for start in (0, 10))
    path = lake.delivery("whole")
    publish_delivery(spark.createDataFrame(old, "id int, part int"), path, ["part"])
    name = register_delivered_table(spark, lake, "whole")
    snapshots, original_sql = [], spark.sql

    def sql_spy(*args):
        snapshots.append(set(spark.table(name).collect()))
        return original_sql(*args)

    publish_delivery(spark.createDataFrame(new, "id int, part int"), path, ["part"])
    monkeypatch.setattr(spark, "sql", sql_spy)
    register_delivered_table(spark, lake, "whole")
    assert len(snapshots) > 3 and all(rows in (old, new) for rows in snapshots)
    assert set(spark.table(name).collect()) == new


def test_served_table_changes_only_on_release_or_rollback(spark, lake):
    served = ServedTable(spark, lake, "served")
    oldest, previous, latest = (
        served.write(spark.range(n).toDF(f"id{n}")) for n in (1, 2, 3)
    )
    served.release(oldest)
    name = served.release(previous)
    assert spark.table(name).columns == served.read().columns == ["id2"]
    assert served.unneeded_folders() == []
    served.release(latest)
    assert served.unneeded_folders() == [oldest]

    mtimes_before = get_parquet_mtimes(served.path)
    served.roll_back()
    assert (spark.table(name).columns, spark.table(name).count()) == (["id2"], 2)
    assert get_parquet_mtimes(served.path) == mtimes_before
    with pytest.raises(IncompleteOutputError):
        served.roll_back()
    with pytest.raises(IncompleteOutputError):
        served.release(f"{served.path}/edition-000009")


def test_new_edition_is_visible_only_after_registration(spark, lake):
    write_first_batch(spark, lake)
    name = register_delivered_table(spark, lake, "sales")
    df = spark.createDataFrame([(5, 1.0, 9)], "id bigint, amount double, batch int")
    write_table(df, lake.delivery("sales"), ["batch"])
    assert spark.table(name).collect() == [(1, 2.5, 1)]
    register_delivered_table(spark, lake, "sales")
    assert spark.table(name).collect() == [(5, 1.0, 9)]


def test_versioned_table_is_pinned_to_registered_commit(spark, lake):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, month date")

    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    table = VersionedTable(spark, lake.delivery("monthly"), "month")
    table.replace(make_df((1, january), (2, february), (3, None)))
    name = register_delivered_table(spark, lake, "monthly")
    table.replace(make_df((4, january)), ["2023-02-01"])
    assert_same_rows(spark.table(name), [(1, january), (2, february), (3, None)])
    register_delivered_table(spark, lake, "monthly")
    assert_same_rows(spark.table(name), [(4, january), (3, None)])
    table.replace(make_df(), table.partitions)
    assert spark.table(register_delivered_table(spark, lake, "monthly")).isEmpty()


def test_unregister_table_preserves_data_files(spark, lake):
    write_first_batch(spark, lake)
    mtimes_before = get_parquet_mtimes(lake.delivery())
    name = register_delivered_table(spark, lake, "sales")
    catalog.unregister_table(spark, name)
    assert not spark.catalog.tableExists(name)
    assert get_parquet_mtimes(lake.delivery()) == mtimes_before


def test_managed_table_is_never_replaced(spark, lake):
    write_first_batch(spark, lake)
    spark.range(2).write.saveAsTable("managed_sales")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, "managed_sales", lake.delivery("sales"))
    assert spark.table("managed_sales").count() == 2


def test_registering_incomplete_output_raises(spark, lake):
    Path(lake.delivery("unfinished")).mkdir(parents=True)
    with pytest.raises(IncompleteOutputError):
        register_delivered_table(spark, lake, "unfinished")


def test_query_parameters_prevent_sql_injection(spark):
    payload = "x' OR '1' = '1"
    result = catalog.query_sql(spark, "SELECT :text, 'x' = :text", {"text": payload})
    assert result.collect() == [(payload, False)]
