import pytest

from cartlake.llm.__main__ import JOBS, main
from cartlake.llm.jobs import read_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_all_output_rows(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    output_path = str(tmp_path / "result")
    main(["document_fingerprints", "--data", data_dir, "--output", output_path])
    assert (
        spark.read.parquet(output_path).count()
        == read_table(spark, data_dir, "documents").count()
    )
