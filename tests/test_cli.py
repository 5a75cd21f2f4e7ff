"""CLI tests, including an end-to-end run from source files to a stored report."""

import os
from datetime import date, datetime

import pytest
from ringledger.cli import build_parser, main, run
from ringledger.ingest.lookups import PRACTICE_HEADERS
from ringledger.jobs import JOBS
from ringledger.sources.folders import read_folder, read_log_folder
from tests.compare import assert_same_rows
from tests.samples import ANN, BO, TOLL, call, make_gzip_report, utc, make_workbook


def write_file_with_fixed_mtime(path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (86_400, 86_400))


def test_folder_readers_preserve_special_characters_and_empty_files(spark, tmp_path):
    folder = tmp_path / "in box"
    contents = {
        "a b/Fwd: +1% é.log": b"1",
        "a%20b/[1]{x}.log": b"\xff",
        "x=1/Re: 0% #?.log": b"",
    }
    for name, content in (contents | {"other.txt": b"2"}).items():
        write_file_with_fixed_mtime(folder / name, content)
    assert_same_rows(
        read_folder(spark, str(folder), "*.log"),
        [
            (name, utc("1970-01-02"), len(content), content)
            for name, content in contents.items()
        ],
    )
    assert_same_rows(read_log_folder(spark, str(folder)), zip(contents, ["1", "�", ""]))


def test_pipeline_runs_end_to_end(spark, tmp_path, monkeypatch):
    master_sheet = [
        list(PRACTICE_HEADERS),
        ["North", 10, None, None, None, None, None, "north"],
    ]
    message_sheet = [
        [],
        ["Date/Time", "Caller ID", "PracticeID"],
        [datetime(2023, 1, 5, 10, 1), ANN, 10],
    ]
    lake_dir = tmp_path / "lake"
    write_file_with_fixed_mtime(
        lake_dir / "1000 - calls.tab.gz", make_gzip_report(call("2023-01-05 10:00:00"))
    )
    write_file_with_fixed_mtime(
        lake_dir / "messages_1000.xlsx", make_workbook({"Messages": message_sheet})
    )
    write_file_with_fixed_mtime(
        lake_dir / "directory.xlsx",
        make_workbook({"master": master_sheet, "phone_map": [[], [1000, TOLL]]}),
    )
    (tmp_path / "forms.csv").write_text(
        "sent,af_acct,lead_name,lead_phone,practice,city,af_msg_id,send_to_emails\n"
        f"1/6/2023,1000,Bo,,north,,{BO},\n"
    )
    monkeypatch.setenv("FORMS", str(tmp_path / "forms.csv"))
    (tmp_path / "site.toml").write_text(f"""
        [inputs.inbox_files]
        folder = "{lake_dir}"
        [inputs.form_leads]
        format = "csv"
        options = {{ path = "$FORMS", header = true }}
        rename = {{ sent = "date_submitted" }}
        """)
    raw_dir, clean_dir, output_dir, settings_path = (
        tmp_path / name for name in ("raw", "clean", "out", "site.toml")
    )
    workbook_option = "--client-workbook directory.xlsx"
    main(
        f"unpack_inbox --settings {settings_path} --warehouse {raw_dir} {workbook_option}".split()
    )
    path_options = (
        f"--settings {settings_path} --source {raw_dir} --warehouse {clean_dir}"
    )
    main(f"refresh_warehouse {path_options} --as-of 2023-01-07T00:00Z".split())
    main(
        f"delivery_call_attribution --from-warehouse {clean_dir} --output {output_dir}".split()
    )
    attribution_df = spark.read.parquet(str(output_dir)).select(
        "callerid", "number_dial", "lag_seconds"
    )
    assert_same_rows(attribution_df, [(ANN, TOLL, 60), (BO, None, None)])


def test_keyword_arguments_become_typed_options():
    parse = build_parser().parse_args
    ledger_args = parse(
        "ledger_append --period-starts 2023-01-01 --allowed-codes A --no-sweep".split()
    )
    assert ledger_args.period_starts == [date(2023, 1, 1)]
    assert ledger_args.allowed_codes == ["A"] and ledger_args.sweep is False
    assert parse("monthly_client_statements --month 2023-01-01".split()).month == date(
        2023, 1, 1
    )
    for incomplete_command in ("stream_calls", "freshness_report"):
        with pytest.raises(SystemExit):
            parse([incomplete_command])


def test_help_lists_every_job_with_its_description():
    help_text = " ".join(build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {' '.join(job.__doc__.split()[:2])}" in help_text
