"""Tests for file ingestion, using reference parsers on a realistic inbox and corrupt input files."""

import gzip
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from ringledger.ingest.carrier import ingest_carrier_files
from ringledger.ingest.extra_columns import typed_message_columns
from ringledger.ingest.history import ingest_history_csv
from ringledger.ingest.lookups import (
    PRACTICE_HEADERS,
    ingest_client_workbooks,
    ingest_practice_json,
    ingest_toll_json,
)
from ringledger.ingest.messages import MESSAGE_HEADERS, ingest_message_workbooks
from ringledger.ingest.sheets import (
    workbook_cells,
    workbook_column_types,
    workbook_header_drift,
)
from ringledger.ingest.unpack import unpack_inbox
from ringledger.loads.calls import load_calls
from ringledger.loads.practices import PRACTICE_TYPES, load_practices
from ringledger.plans.file_billing import billing_from_files
from ringledger.quality.offices import office_sheet_drift
from ringledger.sources.csv_exports import csv_records
from ringledger.sqltext import render_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, records, run_sql
from tests.samples import (
    TOLL,
    TOLL_SHEET,
    call,
    make_gzip_report,
    make_inbox_rows,
    read_rows,
    make_workbook,
    make_workbook_from_xml,
    write_feeds,
)

CELL_TYPES = {str: "text", float: "number", datetime: "date", bool: "boolean"}
NOON = datetime(2023, 1, 5, 12)


@pytest.fixture(scope="module")
def files(sample_feeds):
    return read_rows(sample_feeds, "inbox_files")


def parse_expected_message_rows(files):
    for path, _, sheet_name, rows in brute_force.workbook_sheets(files, "messages"):
        for row_no, cells in brute_force.rows_by_header(rows, 2):
            row = {"file_path": path, "sheet_name": sheet_name, "row_no": row_no}
            for header, name in MESSAGE_HEADERS.items():
                value = cells.get(header)
                int_value = brute_force.number(cells.get(header))
                if name in ("recording_id", "practice_id"):
                    row[name] = int_value
                elif isinstance(value, str) or int_value is not None:
                    row[name] = value if isinstance(value, str) else str(int_value)
            yield row | {"connected": brute_force.moment(cells.get("Date/Time"))}


@pytest.fixture(scope="module")
def unpacked(spark, sample_feeds, files, tmp_path_factory):
    """Return the sample feeds with the row tables rebuilt from the inbox by the reference parsers."""
    csv_rows = brute_force.csv_rows(files)
    history_rows = [
        row | {"af_prac_id": brute_force.number(row["af_prac_id"])} for row in csv_rows
    ]
    unchanged_tables = ("toll_sheet", "practice_sheet", "form_leads")
    return write_feeds(
        tmp_path_factory.mktemp("unpacked"),
        carrier_rows=list(brute_force.report_rows(files)),
        message_rows=list(parse_expected_message_rows(files)),
        history_rows=history_rows,
        **{name: read_rows(sample_feeds, name) for name in unchanged_tables},
    )


def cast_practice_values(values) -> list:
    return [
        (
            brute_force.number(value)
            if dtype == "bigint"
            else value if isinstance(value, str) else None
        )
        for value, dtype in zip(values, PRACTICE_TYPES.values())
    ]


def get_quarantined_paths(warehouse, table) -> set[str]:
    return {row["file_path"] for row in records(warehouse.read(table)) if row["reason"]}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest_carrier_files, "clean_calls"),
        (ingest_message_workbooks, "clean_messages"),
        (billing_from_files, "client_billables"),
    ],
)
def test_file_ingestion_matches_reference_sql(spark, sample_feeds, unpacked, job, sql):
    assert_matches_sql(job(spark, sample_feeds), render_sql(sql), unpacked)


def test_history_csv_ingestion_matches_reference_sql(
    spark, sample_feeds, files, unpacked
):
    history_df = ingest_history_csv(spark, sample_feeds)
    assert_matches_sql(
        history_df.drop("file_path"), render_sql("clean_history"), unpacked
    )
    expected_paths = [(row["file_path"],) for row in brute_force.csv_rows(files)]
    assert_same_rows(history_df.select("file_path"), expected_paths)


def test_workbook_cells_match_reference_parser(spark, sample_feeds, files):
    expected = [
        (
            *sheet,
            row,
            column,
            CELL_TYPES[type(v)],
            *[v if type(v) is dtype else None for dtype in CELL_TYPES],
        )
        for *sheet, rows in brute_force.workbook_sheets(files, "")
        for row, cells in rows.items()
        for column, v in cells.items()
    ]
    assert_same_rows(workbook_cells(spark, sample_feeds), expected)


def test_header_drift_and_inferred_types_match_reference_parser(
    spark, files, feeds_with
):
    headers = ["Whole", "Huge", "Part", "Flag", "When", "Mixed", "Empty", "Whole", 7]
    values = [3.0, 2.0**63, 0.5, True, NOON, 1, "", -(2.0**63), "x"]
    edge_cases = {
        "odd": [[], headers, values, [], [None] * 5 + ["1"]],
        "title only": [["t"]],
        "blank": [],
    }
    valid_sheets = {"tidy": [[], list(reversed(MESSAGE_HEADERS))]}
    files = files + make_inbox_rows(
        {"messages odd.xlsx": make_workbook(edge_cases | valid_sheets)}
    )

    expected_drift = []
    sheet_counts = Counter()
    column_values = defaultdict(list)
    for path, _, name, rows in brute_force.workbook_sheets(files, "messages"):
        header = {
            col_no: text
            for col_no, text in rows.get(2, {}).items()
            if isinstance(text, str)
        }
        data_rows = [cells for row_no, cells in rows.items() if row_no > 2]
        actual_names = set(header.values())
        declared_names = set(MESSAGE_HEADERS)
        headerless_cols = {col_no for cells in data_rows for col_no in cells} - set(
            header
        )
        if rows and (actual_names != declared_names or headerless_cols):
            header_diffs = sorted(declared_names - actual_names), sorted(
                actual_names - declared_names
            )
            expected_drift.append(
                (path, name, *header_diffs, len(headerless_cols), len(data_rows))
            )
        sheet_counts.update(actual_names)
        for col_no, text in header.items():
            column_values[text] += [
                cells[col_no] for cells in data_rows if col_no in cells
            ]

    def infer_type(column):
        value_types = {type(value) for value in column}
        if value_types == {float} and all(
            v == int(v) and -(2**63) <= v < 2**63 for v in column
        ):
            return "bigint"
        spark_types = {
            float: "double",
            bool: "boolean",
            datetime: "timestamp_ntz",
            str: "string",
        }
        return spark_types[value_types.pop()] if len(value_types) == 1 else "string"

    feeds = feeds_with(inbox_files=files)
    assert_same_rows(workbook_header_drift(spark, feeds), expected_drift)
    assert_same_rows(
        workbook_column_types(spark, feeds),
        [
            (text, sheet_counts[text], len(cells), infer_type(cells))
            for text, cells in column_values.items()
        ],
    )


def test_office_lookups_match_reference_parser(spark, sample_feeds, files):
    workbook_rows = [
        (path, row_no, *cast_practice_values(map(cells.get, PRACTICE_HEADERS)))
        for path, _, name, rows in brute_force.workbook_sheets(files, "directory")
        for row_no, cells in brute_force.rows_by_header(rows, 1)
        if name == "master" and cells.keys() >= PRACTICE_HEADERS.keys()
        if any(cells[header] is not None for header in PRACTICE_HEADERS)
    ]
    assert_same_rows(ingest_client_workbooks(spark, sample_feeds), workbook_rows)

    json_rows = []
    for path, document in brute_force.json_documents(files, "practices"):
        columns = [document["map"].get(name, {}) for name in PRACTICE_TYPES]
        for index in set().union(*columns):
            json_rows.append(
                (path, int(index), *cast_practice_values(c.get(index) for c in columns))
            )
    assert_same_rows(ingest_practice_json(spark, sample_feeds), json_rows)

    current_practices = run_sql(render_sql("clean_practices"), sample_feeds).to_pylist()
    expected_drift = []
    for path, row_no, *values in workbook_rows + json_rows:
        office_row = dict(zip(PRACTICE_TYPES, values))
        differences = [
            (
                row["row_no"],
                [name for name in office_row if office_row[name] != row[name]],
            )
            for row in current_practices
            if row["practice_id"] == office_row["practice_id"]
        ]
        closest_match = min(
            differences, key=lambda d: (len(d[1]), d[0]), default=(None, None)
        )
        if office_row["practice_id"] is not None and closest_match[1] != []:
            expected_drift.append(
                (path, row_no, office_row["practice_id"], *closest_match)
            )
    assert_same_rows(office_sheet_drift(spark, sample_feeds), expected_drift)

    toll_map = run_sql(render_sql("toll_account_map"), sample_feeds).to_pylist()
    account_by_toll = {row["toll"]: row["af_acct"] for row in toll_map}
    tolls = [
        (path, int(toll), brute_force.number(account), account_by_toll.get(int(toll)))
        for path, document in brute_force.json_documents(files, "tolls")
        for toll, account in document.items()
    ]
    assert_same_rows(
        ingest_toll_json(spark, sample_feeds), [(*t, t[2] == t[3]) for t in tolls]
    )


# The malformed files in the tests below are intentionally corrupted.


def test_corrupt_carrier_reports_are_quarantined_without_partial_load(
    spark, feeds_with, warehouse
):
    calls = [
        call("2023-01-05 10:00:00", caller, state='"é') for caller in range(1, 30_001)
    ]
    valid = make_gzip_report(*calls, ending="\r\n")
    corrupt = {
        "a cut off.tab.gz": valid[:-9],
        "a empty.tab.gz": b"",
        "a plain.tab.gz": b"not compressed",
        "a latin.tab.gz": gzip.compress(gzip.decompress(valid) + b"\xe9"),
    }
    feeds = feeds_with(
        inbox_files=make_inbox_rows(
            {"b+%20.tab.gz": valid, **corrupt, "c.tab.gz.tmp": valid}
        )
    )
    calls_df = ingest_carrier_files(spark, feeds, warehouse)
    assert_same_rows(
        calls_df.select("file_path", "line_no", "number_orig", "state"),
        [("b+%20.tab.gz", caller + 3, caller, '"é') for caller in range(1, 30_001)],
    )
    assert get_quarantined_paths(warehouse, "unreadable_carrier_reports") == set(
        corrupt
    )
    assert_same_rows(warehouse.read("att_vntge"), [(datetime(2023, 1, 1, 6, 4),)])


def test_sheet_columns_are_mapped_by_header(spark, feeds_with, warehouse):
    headers = ["Phone", None, "Date/Time", "Phone", "Urgent", "PracticeID", "Caller"]
    rows = [
        ["title"],
        headers,
        [3125550101, "no header", NOON, "second", True, " 10.0", False],
        [0.5, None, "1/5/2023 12:00 PM", None, 2.5, -3, 7],
        ["footer", None, 44931.5],
    ]
    sheets = {"one": rows, "two": [[], ["Date/Time"], [NOON]]}
    contents = {
        "messages_1.xlsx": make_workbook(sheets),
        "messages_2.xlsx": make_workbook(sheets, shared=True),
        "messages_3.xlsx": make_workbook(sheets)[:-30],
        "messages_4.xlsx": make_workbook_from_xml(
            {"fine": "<row><c><v>1</v></c></row>", "bad": "<row>"}
        ),
        "messages_5.xlsx": make_workbook_from_xml(
            {"s": f'<row r="{"9" * 25}"><c><v>1</v></c></row>'}
        ),
    }
    messages_df = ingest_message_workbooks(
        spark, feeds_with(inbox_files=make_inbox_rows(contents)), warehouse
    )
    assert "extra_columns" not in messages_df.columns
    stored_df = warehouse.read("af_message_data")
    expected = [
        (NOON, "3125550101", 10, None, {"Urgent": "true"}),
        (NOON, None, None, "7", {"Urgent": "2.5"}),
        (NOON, None, None, None, {}),
    ]
    assert_same_rows(
        stored_df.select(
            "acct", "connected", "phone", "practice_id", "caller_name", "extra_columns"
        ),
        [(account, *row) for account in (1, 2) for row in expected],
    )
    assert get_quarantined_paths(warehouse, "unreadable_message_workbooks") == set(
        list(contents)[2:]
    )


def test_parses_xlsx_rich_text_formulas_and_number_formats(spark, feeds_with):
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    shared_strings = "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    row = (
        '<row r="5"><c t="s"><v>0</v></c><c s="1"><v>0.99999999</v></c><c s="2"><v>3</v></c>'
        '<c r="AA5" t="str"><f>A5</f><v>a &amp; b</v></c><c t="e"><v>#N/A</v></c><c s="1"/></row>'
    )
    content = make_workbook_from_xml(
        {"s": row}, shared_strings, styles, '<workbookPr date1904="1"/>'
    )
    cells_df = workbook_cells(
        spark, feeds_with(inbox_files=make_inbox_rows({"a.xlsx": content}))
    )
    assert_same_rows(
        cells_df.select(
            "row_no", "column_no", "text_value", "number_value", "date_value"
        ),
        [
            (5, 1, "rich", None, None),
            (5, 2, None, None, datetime(1904, 1, 2)),
            (5, 3, None, 3.0, None),
            (5, 27, "a & b", None, None),
        ],
    )


def test_csv_columns_are_mapped_by_header_per_file(spark, feeds_with, warehouse):
    long_text = 'x, "y"\r\n' + "z" * 200_000
    escaped = long_text.replace('"', '""')
    contents = {
        "a.csv": f'﻿caller_name,other,af_prac_id\r\n"{escaped}",1,10.0\r\n\r\n NA\r\n'.encode(),
        "b.csv": b"af_prac_id,call_date,caller_name\n20,1/2/2021,N/A,surplus\n,,",
        "c.csv": b"caller_name\nAnn\n" * 5000 + b"\xe9",
        "d.csv": b"",
    }
    history_df = ingest_history_csv(
        spark, feeds_with(inbox_files=make_inbox_rows(contents)), warehouse
    )
    assert_same_rows(
        history_df.select("caller_name", "af_prac_id", "lead_delivery_date"),
        [
            (long_text, 10, None),
            (" NA", None, None),
            (None, 20, date(2021, 1, 2)),
            (None, None, None),
        ],
    )
    assert get_quarantined_paths(warehouse, "unreadable_history_exports") == {
        "c.csv",
        "d.csv",
    }


def test_incomplete_client_workbooks_are_quarantined(spark, feeds_with, warehouse):
    headers = [*PRACTICE_HEADERS, "notes"]
    master = [headers, ["North", 10, "1000.0"], [None] * 8 + ["note"], [5, 1.5, True]]
    contents = {
        "directory 1.xlsx": make_workbook(
            {"master": master, "phone_map": [["a", "t"], [1000, TOLL]]}
        ),
        "directory 2.xlsx": make_workbook({"Master": master}),
        "directory 3.xlsx": make_workbook({"master": [headers[1:], [10]]}),
        "directory 4.xlsx": make_workbook({"master": []}),
        "directory 5.xlsx": b"PK",
    }
    practices_df = ingest_client_workbooks(
        spark, feeds_with(inbox_files=make_inbox_rows(contents)), warehouse
    )
    assert_same_rows(
        practices_df.select("row_no", "af_practice", "practice_id", "af_acct"),
        [(2, "North", 10, 1000), (4, None, None, None)],
    )
    assert_same_rows(
        warehouse.read("office_tolls"), [("directory 1.xlsx", 2, 1000, TOLL)]
    )
    assert get_quarantined_paths(warehouse, "unreadable_client_workbooks") == set(
        list(contents)[1:]
    )


def test_practice_json_is_cast_and_validated(spark, feeds_with, warehouse):
    valid_json = r"""{
        "pre_sql": ["DROP VIEW kept"],
        "astype": {"practice_id": "Int16", "status": "Int64", "other": "float"},
        "map": {
            "practice_id": {"0": 1e1, "1": " 20.0", "2": 2.5, "3": true, "4": null, "5": -3.0},
            "status": {"0": "é\"", "1": 7, "2": ["a"], "3": {"9": "a"}, "5": ""},
            "other": {"8": 1}}}"""
    malformed = [
        "[]",
        "{}",
        '{"map": 1}',
        '{"map": {"a": []}}',
        '{"map": {"a": {"x": 1}}}',
    ]
    documents = [
        valid_json,
        '{"map": {}}',
        valid_json + "x",
        valid_json.replace("2.5", "NaN"),
        *malformed,
    ]
    contents = {
        f"practices {i}.json": document.encode() for i, document in enumerate(documents)
    }
    spark.range(1).createOrReplaceTempView("kept")
    practices_df = ingest_practice_json(
        spark, feeds_with(inbox_files=make_inbox_rows(contents)), warehouse
    )
    assert_same_rows(
        practices_df.select("row_no", "practice_id", "status"),
        [
            (0, 10, 'é"'),
            (1, 20, None),
            *[(i, None, None) for i in (2, 3, 4)],
            (5, -3, ""),
        ],
    )
    assert get_quarantined_paths(warehouse, "unreadable_practice_lookups") == set(
        list(contents)[2:]
    )
    mismatches_df = warehouse.read("practice_lookup_type_mismatches")
    assert_same_rows(mismatches_df, [("practices 0.json", "status", "Int64", "string")])
    assert spark.catalog.tableExists("kept")


def test_toll_json_keeps_last_entry_for_duplicate_keys(spark, feeds_with, warehouse):
    contents = {
        "tolls 1.json": f"""{{"{TOLL}": 1, "{TOLL}.0": 2, "{TOLL}": "1000", "7": 8005550100.0,
            "8": 1, "8": null, "9": 1e3, "x": 1}}""".encode(),
        "tolls 2.json": b"[]",
        "tolls 3.json": b"{'7': 1}",
    }
    feeds = feeds_with(inbox_files=make_inbox_rows(contents), toll_sheet=TOLL_SHEET)
    assert_same_rows(
        ingest_toll_json(spark, feeds, warehouse).select("toll", "af_acct", "agrees"),
        [(TOLL, 1000, True), (7, 8005550100, False), (8, None, True), (9, None, True)],
    )
    assert get_quarantined_paths(warehouse, "unreadable_toll_lookups") == {
        "tolls 2.json",
        "tolls 3.json",
    }


def test_unpacked_inbox_is_readable_by_downstream_jobs(spark, feeds_with, warehouse):
    def make_client_workbook(name, account):
        master = [list(PRACTICE_HEADERS), [name, 10]]
        return make_workbook(
            {"master": master, "phone_map": [["a", "t"], [account, TOLL]]}
        )

    contents = {
        "a.tab.gz": make_gzip_report(call("2023-01-05 10:00:00")),
        "messages_1.xlsx": make_workbook({"s": [[], ["Date/Time"], [NOON]]}),
        "old.csv": b"callerid\n1\n2\n",
        "directory old.xlsx": make_client_workbook("Old", 1000),
        "directory new.xlsx": make_client_workbook("New", 2000),
        "directory newest.xlsx": b"",
        "directory other.xlsx": make_workbook({"notes": [["hello"]]}),
        "practices.json": b'{"map": {"practice_id": {"0": 10, "1": 20}}}',
        "tolls.json": b"{}",
        "note.txt": b"hello",
    }
    feeds = feeds_with(inbox_files=make_inbox_rows(contents), toll_sheet=TOLL_SHEET)
    assert_same_rows(
        unpack_inbox(spark, feeds, warehouse, client_workbook="directory new.xlsx"),
        [
            ("a.tab.gz", "carrier_rows", 4, None),
            ("messages_1.xlsx", "message_rows", 1, None),
            ("old.csv", "history_rows", 2, None),
            ("directory old.xlsx", "office_practices", 2, None),
            ("directory new.xlsx", "office_practices", 2, None),
            ("directory newest.xlsx", "office_practices", 0, "empty file"),
            (
                "directory other.xlsx",
                "office_practices",
                0,
                "no sheet master with headers",
            ),
            ("practices.json", "office_practice_lookups", 2, None),
            ("tolls.json", "office_toll_lookups", 0, "no data rows"),
            ("note.txt", None, 0, "unknown kind of file"),
        ],
    )
    source = warehouse.location.path
    assert_same_rows(load_calls(spark, source).select("acct_af"), [(2000,)])
    assert_same_rows(load_practices(spark, source).select("af_practice"), [("New",)])


def test_unpack_then_load_matches_direct_ingestion(spark, sample_feeds, warehouse):
    files = records(unpack_inbox(spark, sample_feeds, warehouse))
    assert all(file["row_count"] or file["reason"] for file in files)
    calls_df = load_calls(spark, warehouse.location.path)
    assert_same_rows(calls_df, ingest_carrier_files(spark, sample_feeds))


def test_csv_parser_preserves_bare_carriage_returns():
    parsed_records = csv_records(b'a,b\r\nAnn\rLee,10\n"x\r\ny\r",\r\r\n')
    assert [fields for _, fields in parsed_records] == [
        ["Ann\rLee", "10"],
        ["x\r\ny\r", "\r"],
    ]


def test_extra_column_types_are_inferred_across_all_files(spark, feeds_with, warehouse):
    headers = ["Date/Time", "Count", "Rate", "rate", "Seen at", "Mixed"]
    contents = {
        "messages_1.xlsx": make_workbook(
            {"s": [[], headers, [NOON, 3, 2, True, NOON, 1e40]]}
        ),
        "messages_2.xlsx": make_workbook(
            {"s": [[], headers, [NOON, None, 0.5, None, None, "07"]]}
        ),
    }
    feeds = feeds_with(inbox_files=make_inbox_rows(contents))
    assert_same_rows(
        typed_message_columns(spark, feeds, warehouse).drop(
            "file_path", "sheet_name", "row_no"
        ),
        [
            ("Count", "bigint", 3, None, None, None, None),
            ("Rate", "double", None, 2.0, None, None, None),
            ("Rate", "double", None, 0.5, None, None, None),
            ("rate", "boolean", None, None, True, None, None),
            ("Seen at", "timestamp_ntz", None, None, None, NOON, None),
            ("Mixed", "string", None, None, None, None, str(10**40)),
            ("Mixed", "string", None, None, None, None, "07"),
        ],
    )
    assert (
        dict(warehouse.read("af_message_data").dtypes)["extra_columns"]
        == "map<string,string>"
    )
    wide_df = typed_message_columns(spark, feeds, wide=True)
    assert_same_rows(
        wide_df.select("extra_Count", "extra_Rate", "extra_rate_", "extra_Seen at"),
        [(3, 2.0, True, NOON), (None, 0.5, None, None)],
    )


def test_office_drift_compares_against_closest_matching_practice_row(spark, feeds_with):
    current_practices = [
        {"row_no": 0, "af_prac_id": 10, "af_practice": "North", "status": "closed"},
        {"row_no": 1, "af_prac_id": 10, "af_practice": "North II", "client_id": 5},
    ]
    office_rows = [
        ["North II", 10, None, None, 5],
        ["North", 10],
        ["Gone", 30],
        ["No id"],
    ]
    contents = {
        "directory.xlsx": make_workbook(
            {"master": [list(PRACTICE_HEADERS), *office_rows]}
        ),
        "practices.json": b'{"map": {"practice_id": {"0": 10}, "af_acct": {"0": 1}}}',
    }
    feeds = feeds_with(
        inbox_files=make_inbox_rows(contents), practice_sheet=current_practices
    )
    assert_same_rows(
        office_sheet_drift(spark, feeds),
        [
            ("directory.xlsx", 3, 10, 0, ["status"]),
            ("directory.xlsx", 4, 30, None, None),
            ("practices.json", 0, 10, 0, ["af_practice", "af_acct", "status"]),
        ],
    )
