"""Tests for the tables and files written by the ledger, statement and export jobs."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from ringledger.billing.leads import billable_leads, export_billing_report
from ringledger.billing.ledger import ledger_append
from ringledger.billing.statements import monthly_client_statements
from ringledger.plans.client_maps import export_client_maps
from ringledger.quality.labels import form_practice_options
from ringledger.quality.logs import parse_run_logs
from tests.compare import assert_same_rows, records, settings
from tests.faults import stopping_at
from tests.samples import BO, CY, PRACTICE_SHEET, TOLL_SHEET, call, make_form_lead


def make_ledger_entry(entry_id: int, month: int, code: str = "AF") -> dict:
    required_fields = dict.fromkeys(
        ["client_callerid", "toll_dialed", "campaign_id", "practice_id"], 1
    )
    return required_fields | {
        "entry_id": entry_id,
        "batch_date": date(2023, month, 1),
        "lead_delivery_date": datetime(2023, 1, 1),
        "lead_delivery_code": code,
    }


def test_ledger_ids_are_stable_across_restarts_and_late_entries(
    spark, feeds_with, warehouse
):
    entries = [
        make_ledger_entry(9, 1),
        make_ledger_entry(9, 1),
        make_ledger_entry(2, 2),
        make_ledger_entry(3, 2, "IH"),
    ]
    with stopping_at("billables", commit_no=2):
        ledger_append(spark, feeds_with(ledger_entries=entries), warehouse)
    initial_files = set(warehouse.read("billables").inputFiles())

    feeds = feeds_with(ledger_entries=[*entries, make_ledger_entry(1, 1)])
    ledger_df = ledger_append(spark, feeds, warehouse)
    assert_same_rows(ledger_df.select("id", "entry_id"), [(1, 9), (2, 1), (3, 2)])
    assert initial_files < set(ledger_df.inputFiles())
    rejected_df = warehouse.read("rejected_ledger_entries").select("entry_id", "reason")
    assert_same_rows(rejected_df, [(3, "domain:lead_delivery_code")])

    updated_ledger_df = ledger_append(
        spark, feeds, warehouse, period_starts=[], allowed_codes=["AF", "IH"]
    )
    assert_same_rows(
        updated_ledger_df.filter("id > 3").select("id", "entry_id"), [(4, 3)]
    )


def test_reissuing_one_month_preserves_other_statements(spark, feeds_with, warehouse):
    def make_feeds(*forms):
        return feeds_with(practice_sheet=PRACTICE_SHEET, form_leads=list(forms))

    monthly_client_statements(
        spark,
        make_feeds(make_form_lead("12/5/2022"), make_form_lead("1/5/2023", BO)),
        warehouse,
    )
    revised_feeds = make_feeds(
        make_form_lead("1/5/2023", BO), make_form_lead("1/6/2023", CY)
    )
    totals_df = monthly_client_statements(
        spark, revised_feeds, warehouse, month=date(2023, 1, 20)
    )
    assert_same_rows(
        totals_df.select("statement_month", "new_leads", "leads_to_date"),
        [(date(2022, 12, 1), 1, 1), (date(2023, 1, 1), 2, 3)],
    )
    partition_dirs = sorted(
        Path(path).name for path in warehouse.table("statement_lines").paths()
    )
    assert partition_dirs == ["month=2022-12-01", "month=2023-01-01"]


def test_report_lines_are_sorted_across_part_files(spark, sample_feeds, warehouse):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_billing_report(spark, sample_feeds, warehouse)
    (folder,) = warehouse.table("billing_report").paths()
    files = sorted(Path(folder).glob("part-*"))
    line_numbers = [
        line_no
        for path in files
        for line_no in pq.read_table(path)["line_no"].to_pylist()
    ]
    assert len(files) > 1 and line_numbers == list(range(1, len(line_numbers) + 1))
    report_df = warehouse.read("billing_report").drop("line_no")
    assert_same_rows(report_df, billable_leads(spark, sample_feeds))


def test_client_maps_are_sparse_typed_json(spark, feeds_with, warehouse):
    practices = [
        *PRACTICE_SHEET[:1],
        {"row_no": 7, "af_acct": "1000.0", "status": ' "é"\n'},
    ]
    feeds = feeds_with(practice_sheet=practices, toll_sheet=TOLL_SHEET)
    export_client_maps(spark, feeds_with(), warehouse)
    export_client_maps(spark, feeds, warehouse)
    folder = Path(warehouse.location.path, "lookups")
    document = json.loads((folder / "practices.json").read_bytes())
    assert document["tblnm"] == "d_practice"
    assert document["astype"].keys() == document["map"].keys()
    assert {column: values for column, values in document["map"].items() if values} == {
        "af_practice": {"0": "North"},
        "practice_id": {"0": 10},
        "af_acct": {"7": 1000},
        "status": {"7": ' "é"\n'},
        "lead_email_form": {"0": "north"},
    }
    tolls = json.loads((folder / "tolls.json").read_bytes())
    assert tolls == {"8005550100": 1000, "8005550101": 2000}


def test_options_are_written_one_per_line(spark, feeds_with, warehouse):
    html = "".join(
        f'<option value="{value}">' for value in ["b – é", "", "a\nz", "b – é"]
    )
    form_practice_options(
        spark, feeds_with(form_pages=[{"page_id": 1, "html": html}]), warehouse
    )
    (folder,) = warehouse.text_table("form_practice_options").paths()
    output_bytes = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("part-*"))
    )
    assert output_bytes.decode() == "b – é\na&#10;z\nb – é\n"


def test_log_headers_are_parsed_into_field_names(spark, feeds_with, warehouse):
    header = "%(asctime)s|%(process)d|[%(levelname)s]==>>\n"
    feeds = feeds_with(log_files=[{"file_path": "a.log", "log_text": header}])
    assert parse_run_logs(spark, feeds, warehouse).count() == 0
    layouts_df = warehouse.read("run_log_layouts")
    assert_same_rows(layouts_df, [("a.log", ["asctime", "process", "levelname"])])
