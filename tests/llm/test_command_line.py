"""Tests for the corpus jobs' command-line interface."""

from jointstats.llm.__main__ import main


def test_cli_writes_job_output(spark, sample_dir, sample_texts, tmp_path):
    main(["quality_verdicts", sample_dir, str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(sample_texts)
