"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from cartlake.jobs import JOBS
from cartlake.operators import joins, summaries
from cartlake.sources.tables import ORDER_ITEMS, ORDERS, Tables

# Jobs that build a single lazy query plan from the source tables to the result.
SINGLE_PLAN_JOBS = """
    cast_columns normalize_text deduplicate_exact deduplicate_by_key profile_columns
    infer_landing_types repair_city_names join_order_totals find_orphans order_snapshot_diff
    query_sql sales_summary sales_cube top_products_per_category price_changes delivery_times
    delivery_summary delivery_lanes late_delivery_causes carrier_backlog delivery_probability_curve
    freight_rate_model seller_dispatch_compliance payment_reconciliation monthly_receivables
    buyer_cohort_retention review_score_by_delay complaint_terms approx_best_sellers
""".split()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df):
        df.explain("extended")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plans_have_no_python_udf_cross_join_or_forced_broadcast(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|strategy=broadcast", plan
    )


def test_handle_nulls_broadcasts_only_within_key_limit(
    spark, sample_dir, plan_of, monkeypatch
):
    assert "strategy=broadcast" in plan_of(JOBS["handle_nulls"](spark, sample_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    plan = plan_of(JOBS["handle_nulls"](spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|strategy=broadcast", plan
    )


def test_find_orphans_scans_each_table_once_without_joins(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["find_orphans"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (8, 0)


def test_zone_scan_prunes_partitions_and_columns_and_pushes_filters(
    spark, sample_dir, plan_of
):
    scan = plan_of(JOBS["scan_zone"](spark, sample_dir)).split("FileScan")[-1]
    assert re.search(r"PartitionFilters: \[[^]]*>= 2022-03-01[^]]*2022-09-15", scan)
    assert "EqualTo(order_status,delivered)" in scan
    assert "order_approved_at" not in scan


def test_deduplication_preserves_column_pruning(spark, sample_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(JOBS["sales_summary"](spark, sample_dir))
    )
    assert sorted(schema.count(":") for schema in schemas) == [2, 2, 4]


def test_top_products_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["top_products_per_category"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def scorecard(items, orders):
    return summaries.seller_scorecard(joins.join_order_items(items, orders))


def with_group_totals(items, _):
    return joins.join_null_safe(items, items.groupBy("order_id").count(), ["order_id"])


def orphans(items, orders):
    return joins.find_orphans(items, orders, ["order_id"])


@pytest.mark.parametrize("operator", [scorecard, with_group_totals, orphans])
def test_hot_join_key_triggers_aqe_skew_join(
    spark, sample_dir, plan_of, configure, operator
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    tables = Tables(spark, sample_dir)
    skewed_key = when(pmod(F.hash("order_id"), lit(3)) == 0, "hot").otherwise(
        col("order_id")
    )
    items_df = tables.raw(ORDER_ITEMS).repartition(8).withColumn("order_id", skewed_key)
    result_df = operator(items_df, tables.read(ORDERS))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
