"""Tests for quarantine replay and buyer data erasure. All records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from cartlake.plans.quarantine import LOCAL_FORMATS, ReplayableLines
from cartlake.sources.tables import STAGED_LINES
from tests.support.compare import assert_same_rows
from tests.support.disk import get_parquet_mtimes
from tests.support.tables import make_dataframe
from tests.support.work import inject_create_failure

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)


@pytest.mark.parametrize("lost_file", ["/_commits/", "/_SUCCESS"])
def test_interrupted_replay_does_not_lose_or_duplicate_records(
    spark, lake, monkeypatch, lost_file
):
    raw_values = [
        ("1.50", None),
        ("R$ 2,50", "31/12/2022 23:59"),
        ("3,50", "31/02/2022 00:00"),
    ]
    rows = [
        {"record_id": n, "order_id": "o", "price": price, "shipped_at": shipped_at}
        for n, (price, shipped_at) in enumerate(raw_values)
    ]
    ReplayableLines(spark, lake).start_from(make_dataframe(spark, STAGED_LINES, rows))
    mtimes_before = get_parquet_mtimes(lake.clean())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_create_failure(patch, lost_file)
        ReplayableLines(spark, lake).replay(LOCAL_FORMATS)

    lines = ReplayableLines(spark, lake)
    assert lines.clean.read().count() + lines.held().count() == 3
    lines.replay(LOCAL_FORMATS)
    assert_same_rows(
        lines.clean.read().select("record_id", "price"), [(0, 1.5), (1, 2.5)]
    )
    assert lines.held().select("price", "_reasons").collect() == [
        ("3,50", ["bad_shipped_at"])
    ]
    assert mtimes_before.items() < get_parquet_mtimes(lake.clean()).items()
