"""Review reports: scores by delivery delay and complaint terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from cartlake.functions import delivery
from cartlake.functions.columns import all_not_null
from cartlake.functions.money import safe_divide
from cartlake.functions.reviews import MESSAGE, is_bad, is_scored
from cartlake.functions.text import trim_to_null, terms, extract_words
from cartlake.sources.tables import REVIEWS, Tables


def review_score_by_delay(
    spark: SparkSession, data_dir: str, max_days: int = 15
) -> DataFrame:
    """Aggregate review scores by delivery delay.

    Returns one row per day of delay. Delays are clamped to ``[-max_days, max_days]``.
    """
    tables = Tables.for_job(spark, data_dir)
    # Reduce each message to a flag before deduplicating to avoid shuffling the text.
    reviews = (
        tables.raw(REVIEWS)
        .filter(is_scored())
        .select(
            *REVIEWS.key,
            "review_score",
            trim_to_null(MESSAGE).isNotNull().alias("commented")
        )
        .distinct()
    )
    delivered = tables.orders(*delivery.DELIVERY_TIME_COLUMNS).filter(
        delivery.is_valid()
    )
    clamped_delay = greatest(
        least(delivery.delay_days(), lit(max_days)), lit(-max_days)
    )
    return (
        reviews.join(delivered, "order_id")
        .groupBy(clamped_delay.alias("delay_days"))
        .agg(
            count("*").alias("n_reviews"),
            count_distinct("order_id").alias("n_orders"),
            avg("review_score").alias("mean_score"),
            avg(is_bad().cast("int")).alias("bad_share"),
            avg(col("commented").cast("int")).alias("comment_share"),
        )
    )


def complaint_terms(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Score unigrams and bigrams by their association with bad reviews.

    A term is counted once per review. Its ``lift`` is the bad-review rate among reviews that
    contain it, divided by the rate among all reviews that have a message.
    """
    reviews = (
        Tables.for_job(spark, data_dir)
        .raw(REVIEWS)
        .filter(is_scored() & all_not_null(MESSAGE))
    )
    labeled_reviews = reviews.select(*REVIEWS.key, is_bad().alias("is_bad"), MESSAGE)
    base_rate = (
        labeled_reviews.drop(MESSAGE)
        .distinct()
        .agg(avg(col("is_bad").cast("int")))
        .scalar()
    )
    return (
        labeled_reviews.distinct()
        .select("is_bad", extract_words(MESSAGE).alias("words"))
        .select("is_bad", explode(terms("words")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_reviews"), count_if("is_bad").alias("n_bad"))
        .filter(col("n_reviews") >= min_reviews)
        .withColumn("lift", safe_divide(safe_divide("n_bad", "n_reviews"), base_rate))
    )
