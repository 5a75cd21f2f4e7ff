"""Explicit schemas for the raw inputs. Neither batch nor streaming reads use schema inference."""

# Fields of a carrier report line, in positional order.
CARRIER_CELLS = (
    "first_cell",
    "route",
    "connected_date",
    "connected_time",
    "number_orig",
    "number_dial",
    "number_term",
    "duration",
    "line_kind",
    "dispo_code",
    "state",
)

RAW_SCHEMAS = {
    "carrier_rows": "file_path string, line_no bigint, "
    + ", ".join(f"{field} string" for field in CARRIER_CELLS),
    "message_rows": """
        file_path string, sheet_name string, row_no bigint, connected timestamp_ntz,
        recording_id bigint, callerid string, call_for_ad string, caller_name string,
        phone string, ext string, addr_state string, addr_city string, practice_id bigint,
        besttime string, sent_emails_to string, reference string, city_id string, email string,
        statecheck string, zipcode string, majorcity string, dispo string, history string,
        client string""",
    "form_leads": """
        date_submitted string, af_acct string, lead_name string, lead_phone string,
        practice string, city string, af_msg_id string, send_to_emails string""",
    "history_rows": """
        callerid string, delivery_code string, practice string, caller_name string,
        how_sent string, toll string, call_date string, lead_delivery_date string,
        processed string, af_acct string, af_prac_id bigint""",
    "practice_sheet": """
        row_no bigint, af_practice string, af_prac_id bigint, af_acct string, lead_ref_id bigint,
        client_id bigint, lead_company string, status string, lead_email_form string""",
    "toll_sheet": "row_no bigint, af_acct string, toll string",
    "inbound_calls": """
        id bigint, connected timestamp_ntz, duration bigint, number_orig string,
        number_dial string, number_term string, disconnect_code string, zip string, state string,
        created timestamp_ntz""",
    "ledger_entries": """
        entry_id bigint, batch_date date, client_callerid bigint, toll_dialed bigint,
        campaign_id bigint, practice_id bigint, names array<string>,
        lead_delivery_date timestamp_ntz, lead_delivery_code string""",
    "lake_files": "file_path string, modified timestamp, size_bytes bigint",
    "inbox_files": "file_path string, modified timestamp, file_bytes binary",
    "log_files": "file_path string, log_text string",
    "form_pages": "page_id bigint, fetched timestamp, html string",
    "lead_identities": """
        check_id bigint, audit_round int, practice_id bigint, callerid string, caller_name string,
        person_id bigint""",
}
