"""Test the command-line interface."""

import base64
import hashlib

import pytest

from jointstats.cli import main
from jointstats.sources.dataset import Dataset
from tests.comparison import assert_rows


def test_job_reads_secrets_file_and_saves_output(spark, make_tables, tmp_path):
    data_dir = make_tables(merchant_users=[{"id": 1, "email": "ann"}])
    secrets_path = tmp_path / "secrets.toml"
    # Fake salt, used only in this test.
    secrets_path.write_text('salt = "pepper"')
    output_args = ["--save-to", str(tmp_path / "saved"), "--format", "csv"]
    main(["hash_routine_call", data_dir, "--secrets", str(secrets_path), *output_args])
    token = base64.b64encode(hashlib.sha256(b"annpepper").digest()).decode()
    assert_rows(
        Dataset(spark, tmp_path / "saved")["hash_routine_call"], [("ann", token)]
    )


def test_job_keyword_arguments_are_exposed_as_cli_options(spark, make_tables, capsys):
    data_dir = make_tables(merchant_users=[{"id": 1, "email": "ann@example.com"}])
    main(["mask_by_role", data_dir, "--roles", "intern", "visitor"])
    assert capsys.readouterr().out.count("XXXXX@example.com") == 2


def test_job_fails_when_secret_is_missing(
    spark, small_dir, tmp_path, capsys, no_secrets
):
    with pytest.raises(ValueError, match="JOINTSTATS_SALT"):
        main(["token_audit", small_dir])
    (tmp_path / "empty.toml").touch()
    with pytest.raises(SystemExit):
        main(["token_audit", small_dir, "--secrets", str(tmp_path / "empty.toml")])
    assert "must define salt" in capsys.readouterr().err
