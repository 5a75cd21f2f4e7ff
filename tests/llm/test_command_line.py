"""Tests for the corpus job CLI."""

import pytest

from ringledger.llm import __main__ as command_line
from tests.compare import assert_same_rows
from tests.llm.corpus import create_dataframe


def test_job_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    create_dataframe(spark, [(1, "Hello world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command_line.main(
        ["document_token_counts", f"--source={tmp_path}", f"--output={tmp_path}/out"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(1, 11, 2, False)])


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
