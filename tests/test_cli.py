import re
from pathlib import Path

import pytest

from cartlake.cli import main
from cartlake.jobs import JOBS
from cartlake.plans.serving import ServedTable
from cartlake.sources.zones import read_table
from tests.support.disk import write_landing_csv
from tests.support.tables import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in docs] == []


def test_run_validates_job_parameters_and_writes_full_result(
    spark, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    job_args = ["run", "top_products_per_category", "--data", awkward_dir]
    main([*job_args, "--set", "top=2", "--output", output_path])
    assert {row.position for row in spark.read.parquet(output_path).collect()} == {1, 2}
    with pytest.raises(SystemExit, match="no parameter depth"):
        main([*job_args, "--set", "depth=2"])


def test_runs_single_stage_or_scheduled_load(spark, awkward_dir, lake, capsys):
    write_landing_csv(
        lake.landing,
        "order_items",
        "2023010100",
        1,
        "order_id,order_item_id,price",
        "o,1,12.34",
    )
    path_args = ["--landing", lake.landing, "--lake", lake.root]
    main(["batch", *path_args, "--data", awkward_dir, "--stage", "convert"])
    assert read_table(spark, lake.staged("order_items")).count() == 1
    main(["load-items", *path_args, "--at", "2023-01-01T06:00"])
    assert "12.34" in capsys.readouterr().out


def test_reloaded_slice_is_listed_as_superseded(awkward_dir, lake, capsys):
    table_args = ["--table", lake.staged("slices")]
    source_args = [
        "--source",
        f"{awkward_dir}/order_updates.parquet",
        "--time-column",
        "updated_at",
    ]
    for _ in range(2):
        main(
            [
                "load-slices",
                *source_args,
                *table_args,
                "--start",
                "2023-01-10",
                "--end",
                "2023-01-10T06:00",
            ]
        )
    main(["compact", *table_args])
    main(["superseded", "--lake", lake.root])
    [superseded_dir] = capsys.readouterr().out.splitlines()
    assert superseded_dir.endswith("slice=2023011000")


def test_refresh_figures_processes_given_time_range(tmp_path, lake, capsys):
    item = {
        "order_id": "o",
        "seller_id": "newcomer",
        "price": "7.25",
        "landed_at": "2023-01-02",
    }
    data_dir = write_tables(
        tmp_path / "data", item_updates=[{"change_type": "upsert", **item}]
    )
    run_args = ["--run", "1", "--start", "2023-01-02", "--end", "2023-01-02T06:00"]
    main(["refresh-figures", "--data", data_dir, "--lake", lake.root, *run_args])
    assert re.search(r"newcomer.*7\.25", capsys.readouterr().out)


def test_rollback_restores_previous_release(spark, lake):
    served = ServedTable(spark, lake, "numbers")
    for n_rows in (1, 2):
        name = served.release(served.write(spark.range(n_rows)))
    main(["roll-back", "numbers", "--lake", lake.root])
    assert spark.table(name).count() == 1
