"""Second stage: cast, normalize, deduplicate and validate data, reconciling every input row."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from cartlake.functions.delivery import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
)
from cartlake.functions.formats import Parser, read_time_or_day_first
from cartlake.functions.money import cast_decimals_to_double, total
from cartlake.functions.reviews import is_scored
from cartlake.operators import cleaning, profiling
from cartlake.operators.audit import (
    COPY_COUNT,
    audit_stage,
    assert_balanced,
    get_duplicate_rows,
)
from cartlake.operators.cleaning import REASONS, has_reasons, reasons_text
from cartlake.operators.frames import union_all
from cartlake.operators.joins import join_null_safe, semi_join_on_keys
from cartlake.session import run_concurrently
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import (
    GEO_POINTS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    STAGED_LINES,
    TIME,
    Table,
    Tables,
)
from cartlake.sources.zones import Lake, write_table

ORDER_STATUSES = (
    "created",
    "approved",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

# Raw columns of a shipped order line, and the target types of the columns that are cleaned.
LINE_FIELDS = [name for name in STAGED_LINES.columns if name != "record_id"]
LINE_TYPES = {
    "order_id": "string",
    "order_item_id": "bigint",
    "seller_id": "string",
    "zip_code_prefix": "string",
    "city": "string",
    "price": MONEY,
    "shipped_at": TIME,
}

ORPHAN_REASON = "no_clean_order"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the staged lines to identify data quality issues."""
    lines = Tables.for_job(spark, data_dir).raw(STAGED_LINES)
    return profiling.profile_columns(lines, LINE_FIELDS).drop("n_chars")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged line columns, setting unparseable values to null and recording the reason.

    Shipping timestamps may also use a day-first format. Zip code prefixes remain strings.
    """
    typed_lines = cleaning.cast_columns(
        Tables.for_job(spark, data_dir).raw(STAGED_LINES),
        {"item_no": "int", "zip": "string", "price": MONEY, "shipped_at": TIME},
        formats={"shipped_at": read_time_or_day_first},
        renames={"order_item_id": "item_no", "zip_code_prefix": "zip"},
        keep=["record_id"],
    )
    return cast_decimals_to_double(
        typed_lines.select("*", reasons_text()).drop(REASONS)
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the ``city`` and ``note`` columns of the staged lines."""
    lines = Tables.for_job(spark, data_dir).read(STAGED_LINES, "city", "note")
    return cleaning.normalize_text(lines, ["city", "note"])


def handle_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items with a null price, product or seller, and fill nulls in optional columns.

    Freight defaults to 0, and the shipping deadline to the latest among the order's items.
    ``n_defaults`` counts the defaults applied to each row.
    """
    tables = Tables.for_job(spark, data_dir)
    deadline_col = "shipping_limit_date"
    items = tables.items(
        "product_id", "seller_id", "price", "freight_value", deadline_col
    )
    # Join only the few items with a null deadline, and aggregate only their orders.
    raw_items = tables.raw(ORDER_ITEMS)
    is_deadline_null = col(deadline_col).isNull()
    affected_order_items = semi_join_on_keys(
        raw_items, raw_items.filter(is_deadline_null), ["order_id"]
    )
    latest_deadlines = affected_order_items.groupBy("order_id").agg(
        F.max(deadline_col).alias("latest")
    )
    item_dfs = [
        items.filter(~is_deadline_null),
        join_null_safe(items.filter(is_deadline_null), latest_deadlines, ["order_id"]),
    ]
    uses_default_freight = col("freight_value").isNull()
    uses_default_deadline = col(deadline_col).isNull() & col("latest").isNotNull()
    with_default_counts = union_all(item_dfs).withColumn(
        "n_defaults",
        uses_default_freight.cast("int") + uses_default_deadline.cast("int"),
    )
    filled_items = cleaning.handle_nulls(
        with_default_counts,
        required=["price", "product_id", "seller_id"],
        defaults={"freight_value": 0, deadline_col: col("latest")},
    )
    return cast_decimals_to_double(
        filled_items.select(*items.columns, reasons_text(), "n_defaults")
    )


def deduplicate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the keyless geolocation table, counting each row's copies."""
    return cleaning.deduplicate(
        Tables.for_job(spark, data_dir).raw(GEO_POINTS), count_as="n_copies"
    )


def deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently answered review per order to prevent join fan-out."""
    review_cols = ["review_score", "review_comment_message", "review_answer_timestamp"]
    tables = Tables.for_job(spark, data_dir)
    reviews = tables.reviews(*review_cols).select("order_id", "review_id", *review_cols)
    return cleaning.deduplicate(
        reviews,
        ["order_id"],
        ["review_answer_timestamp", "review_id"],
        count_as="n_reviews",
    )


def order_timeline_rules() -> dict[str, Column]:
    """Return the validation rules for an order's status and timestamps."""

    def is_chronological(earlier_col: str, later_col: str) -> Column:
        return col(later_col).isNull() | (col(later_col) >= col(earlier_col))

    return {
        "known_status": col("order_status").isin(*ORDER_STATUSES),
        "approval_after_purchase": is_chronological(PURCHASED_AT, APPROVED_AT),
        "handover_after_approval": is_chronological(APPROVED_AT, SHIPPED_AT),
        "delivery_after_handover": is_chronological(SHIPPED_AT, DELIVERED_AT),
        "delivered_has_date": col(DELIVERED_AT).isNotNull()
        | (col("order_status") != "delivered"),
    }


def split_rejects(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write orders with a valid status and timeline to the clean zone and quarantine the rest.

    Returns each order's validation result and failed rules, read from the two written tables.
    """
    lake = Lake.at(spark, lake_root)
    valid, rejected = cleaning.split_rejects(
        Tables.for_job(spark, data_dir).orders(), order_timeline_rules()
    )
    valid = write_table(valid, lake.clean("plausible_orders"))
    rejected = write_table(rejected, lake.quarantine("implausible_orders"))
    return valid.select(
        "order_id", lit("valid").alias("side"), lit("").alias("reasons")
    ).union(rejected.select("order_id", lit("rejected"), reasons_text()))


def clean_lines(
    lines: DataFrame, formats: Mapping[str, Parser] | None = None
) -> DataFrame:
    """Cast and normalize staged lines, keeping ``raw`` values and recording rejection reasons."""
    return (
        lines.withColumn("raw", struct(*LINE_FIELDS))
        .transform(
            cleaning.cast_columns, LINE_TYPES, formats, keep=["record_id", "raw"]
        )
        .transform(cleaning.normalize_text, ["city"])
        .transform(
            cleaning.handle_nulls, required=["order_id"], defaults={"city": "unknown"}
        )
    )


def select_clean_columns(cleaned_lines: DataFrame) -> DataFrame:
    """Select the columns written to the clean zone."""
    return cleaned_lines.select("record_id", *LINE_TYPES, "raw.note")


def select_quarantine_columns(cleaned_lines: DataFrame) -> DataFrame:
    """Select the columns written to quarantine: record ID, raw values and rejection reasons."""
    return cleaned_lines.select("record_id", "raw.*", REASONS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines with their ``raw`` values, rejection reasons and ``outcome``.

    A line is a ``duplicate`` if an earlier record has identical raw values. Otherwise it is
    ``rejected`` if it has any rejection reasons, and ``valid`` if it has none.
    """
    # Join back on record_id rather than the values, so heavily duplicated lines cause no skew.
    first_occurrences = lines.groupBy(*LINE_FIELDS).agg(
        F.min("record_id").alias("record_id")
    )
    cleaned_lines = clean_lines(lines).join(
        first_occurrences.select("record_id", lit(True).alias("is_first")),
        "record_id",
        "left",
    )
    outcome = (
        when(col("is_first").isNull(), "duplicate")
        .when(has_reasons(), "rejected")
        .otherwise("valid")
    )
    return cleaned_lines.withColumn("outcome", outcome).drop("is_first")


def clean_staged_lines(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean the shipped order lines and reconcile the output against the input.

    Valid lines are cast and written to the clean zone. Rejected lines are quarantined with their
    raw values. Returns every line's outcome, rejection reasons and cleaned values.
    """
    lake = Lake.at(spark, lake_root)
    lines = Tables.for_job(spark, data_dir).raw(STAGED_LINES)
    classified = materialize(classify_lines(lines))
    valid, rejected, duplicates = (
        classified.filter(col("outcome") == outcome)
        for outcome in ("valid", "rejected", "duplicate")
    )
    quarantined = write_table(
        select_quarantine_columns(rejected), lake.quarantine("shipped_lines")
    )

    def reconcile(written_df: DataFrame) -> None:
        audit = audit_stage(lines, written_df, quarantined, duplicates=duplicates)
        assert_balanced(audit, "cleaning the shipped lines")

    write_table(
        select_clean_columns(valid), lake.clean("shipped_lines"), check=reconcile
    )
    return cast_decimals_to_double(
        classified.select(
            "record_id", "outcome", reasons_text(alphabetical=True), *LINE_TYPES
        )
    )


def validity_rules() -> dict[str, dict[str, Column]]:
    """Return the validation rules that rows must pass to enter the clean zone, by table name."""
    return {
        ORDERS.name: {
            "has_customer": col("customer_id").isNotNull(),
            "has_purchase_time": col(PURCHASED_AT).isNotNull(),
        },
        ORDER_ITEMS.name: {"price_not_negative": col("price") >= 0},
        PAYMENTS.name: {"value_not_negative": col("payment_value") >= 0},
        REVIEWS.name: {"score_in_range": is_scored()},
    }


def clean_zone_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write orders, items, payments and reviews to the clean zone with referential integrity.

    Duplicates are dropped. Invalid rows are quarantined, as are orphaned rows with no matching
    clean order. Returns one row of reconciliation counts per table.
    """
    tables = Tables.for_job(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    child_tables = (ORDER_ITEMS, PAYMENTS, REVIEWS)
    run_concurrently(
        spark,
        [partial(tables.check_schema, table) for table in (ORDERS, *child_tables)],
    )
    orders, orders_summary = _clean_table(tables, lake, ORDERS, clean_orders=None)
    child_results = run_concurrently(
        spark,
        [partial(_clean_table, tables, lake, table, orders) for table in child_tables],
    )
    return union_all([orders_summary, *(summary for _, summary in child_results)])


def _clean_table(
    tables: Tables, lake: Lake, table: Table, clean_orders: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Write a table's clean and quarantined rows; return the clean rows and a row count summary."""
    source_df = tables.raw(table)
    deduplicated = cleaning.deduplicate(source_df, count_as=COPY_COUNT)
    validated = cleaning.check_rules(deduplicated, validity_rules()[table.name])
    if clean_orders is not None:
        clean_order_ids = clean_orders.select("order_id", lit(True).alias("known"))
        orphan_check = {ORPHAN_REASON: col("known").isNull() & ~has_reasons()}
        validated = cleaning.add_reasons(
            validated.join(clean_order_ids, "order_id", "left"), orphan_check
        )
    validated = materialize(validated)

    valid, rejected = cleaning.split_rejects(validated.select(*table.columns, REASONS))
    quarantined = write_table(rejected, lake.quarantine(table.name))

    def reconcile(written_df: DataFrame) -> None:
        audit = audit_stage(
            source_df, written_df, quarantined, duplicates=get_duplicate_rows(validated)
        )
        assert_balanced(audit, f"cleaning {table.name}")

    clean_df = write_table(valid, lake.clean(table.name), check=reconcile)
    is_orphaned = array_contains(REASONS, ORPHAN_REASON)
    clean_counts = struct(
        count("*").alias("n_clean"), count_distinct("order_id").alias("n_orders")
    )
    summary = validated.agg(
        lit(table.name).alias("table_name"),
        total(COPY_COUNT).alias("n_input"),
        total(col(COPY_COUNT) - 1).alias("n_duplicates"),
        count_if(has_reasons() & ~is_orphaned).alias("n_invalid"),
        count_if(is_orphaned).alias("n_orphaned"),
    ).withColumn("kept", clean_df.agg(clean_counts).scalar())
    return clean_df, summary.select("*", "kept.*").drop("kept")
