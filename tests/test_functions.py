from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cartlake.functions import delivery, formats, geo, text, times
from cartlake.sources.tables import ORDERS
from tests.support.tables import make_dataframe


def evaluate_expression(spark, expression, values):
    """Return a dict mapping each input string to the expression's result."""
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", expression(col("value"))).collect())


@pytest.mark.parametrize(
    ("reader", "fits", "misfits"),
    [
        (
            formats.read_integer,
            {"007": 7, "-12": -12},
            ["+1", "1.0", "1234567890", "1\n", "٣"],
        ),
        (
            formats.read_amount,
            {"12.5": Decimal("12.50"), "-3": Decimal(-3)},
            ["12,50", "1.999", ".5", "5.", "1e3", "NaN", "R$ 1", "1" * 17],
        ),
        (
            formats.read_time,
            {str(time): time for time in (datetime(2022, 3, 13, 2, 30), datetime.min)},
            [
                "2022-02-30 00:00:00",
                "2022-01-01 24:00:00",
                "0000-01-01 00:00:00",
                "2022-01-01",
            ],
        ),
        (
            formats.read_time_or_day_first,
            {"29/02/2020 13:05": datetime(2020, 2, 29, 13, 5)},
            ["29/02/2021 13:05", "1/2/2020 13:05", "29/02/2020 13:05:00"],
        ),
    ],
)
def test_readers_parse_valid_input_and_return_null_otherwise(
    spark, reader, fits, misfits
):
    assert evaluate_expression(
        spark, reader, [*fits, *misfits]
    ) == fits | dict.fromkeys(misfits)


def test_normalizes_case_accents_and_whitespace_idempotently(spark):
    expected = {
        "  São\t\N{NO-BREAK SPACE}PAULO\n": "sao paulo",
        "SA\N{COMBINING TILDE}O Ç!": "sao c!",
        "Straße ø 😀": "straße ø 😀",
        " \N{EM SPACE}": None,
    }
    assert evaluate_expression(spark, text.normalized, expected) == expected
    normalized_twice = evaluate_expression(
        spark, lambda value: text.normalized(text.normalized(value)), expected
    )
    assert normalized_twice == expected


def test_terms_are_distinct_unigrams_and_bigrams(spark):
    actual = evaluate_expression(
        spark,
        lambda value: text.terms(text.extract_words(value)),
        ["Não, NÃO 2x", "?", None],
    )
    assert actual == {
        "Não, NÃO 2x": ["nao", "x", "nao nao", "nao x"],
        "?": [],
        None: [],
    }


def test_slice_label_floors_timestamp_to_slice_boundary(spark):
    expected = {
        "2023-01-01 05:59:59.999999": "2023010100",
        "2023-01-01 06:00:00": "2023010106",
        "0987-12-31 23:00:00": "0987123118",
    }
    labels = evaluate_expression(
        spark, lambda value: times.slice_label(value.cast("timestamp_ntz")), expected
    )
    assert labels == expected
    assert times.boundary_label("0987-12-31 18:00") == "0987123118"


@pytest.mark.parametrize(
    "at", ["2023-01-01 03:00", "2023-01-01 06:00:01", "2023-01-01 06:00Z"]
)
def test_boundary_label_rejects_invalid_boundaries(at):
    with pytest.raises(ValueError):
        times.boundary_label(at)


def test_hours_between_ignores_session_timezone_dst(spark):
    hours = times.hours_between(
        times.timestamp_literal("2022-03-13 01:00"),
        times.timestamp_literal("2022-03-13 05:30"),
    )
    assert spark.range(1).select(hours).first()[0] == 4.5


def test_distance_km_returns_great_circle_distance(spark):
    def compute_distance_km(*coords):
        return spark.range(1).select(geo.distance_km(*map(lit, coords))).first()[0]

    assert compute_distance_km(0, 0, 0, 90) == pytest.approx(10_007.543)
    assert compute_distance_km(-23.5, -46.6, -23.5, -46.6) == 0


def test_delivery_is_late_from_day_after_due_date(spark):
    purchased_at = "2022-01-01 12:00"
    cases = {
        (purchased_at, "2022-01-10 23:59", "2022-01-10"): (
            "on_time",
            date(2022, 1, 10),
            9,
            0,
        ),
        (purchased_at, "2022-01-11 00:00", "2022-01-10"): (
            "late",
            date(2022, 1, 10),
            10,
            1,
        ),
        (purchased_at, "2022-02-01 00:00", None): ("late", date(2022, 1, 31), 31, 1),
        (purchased_at, purchased_at, None): ("on_time", date(2022, 1, 31), 0, -30),
        (purchased_at, "2022-01-01 11:59", None): (
            "invalid",
            date(2022, 1, 31),
            None,
            None,
        ),
        (None, purchased_at, None): ("invalid", None, None, None),
        (None, None, "2022-01-10"): ("pending", date(2022, 1, 10), None, None),
    }
    orders = make_dataframe(
        spark,
        ORDERS,
        [dict(zip(delivery.DELIVERY_TIME_COLUMNS, case)) for case in cases],
    )
    actual = orders.select(
        delivery.delivery_status(),
        delivery.due_date(),
        delivery.lead_days(),
        delivery.delay_days(),
    )
    assert actual.collect() == list(cases.values())
