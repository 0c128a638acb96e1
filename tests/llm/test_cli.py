"""Test the command-line interface for the corpus jobs."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows
from tonemill.llm import cli, jobs


def test_job_writes_full_result_and_does_not_overwrite(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "logging_session", lambda: spark)
    output_path = f"{tmp_path}/digests"
    argv = ["byte_pair_digests", "--data", tiny_data, "--output", output_path]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(argv)
    assert_same_rows(
        spark.read.parquet(output_path), jobs.byte_pair_digests(spark, tiny_data)
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__.splitlines()[0] in help_text for job in cli.JOBS.values())
