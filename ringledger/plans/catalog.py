"""Register the published tables and reports as persistent views in the Spark SQL catalog.

The catalog stores views as SQL text, so the reports are defined here in SQL. Any session that
shares the catalog can then query them by name without installing this package.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringledger.billing.deliveries import FORM_CODE, MESSAGE_CODE
from ringledger.billing.leads import LEAD_ARRAY_COLUMNS
from ringledger.loads.calls import CALL_COLUMNS
from ringledger.loads.forms import FORMS
from ringledger.loads.history import PRIOR_BILLABLES
from ringledger.loads.practices import PRACTICES
from ringledger.loads.tables import StoredTables
from ringledger.loads.vintages import CALLS, MESSAGES, VINTAGE_TABLES
from ringledger.traffic.outcomes import SUMMARY_LISTS

NAMESPACE = "ringledger"

CLIENT_REPORT = """
    SELECT lead_ref_id AS client_lead_id, lead_company AS client_company, leads.*
    FROM billable_leads leads JOIN d_practice ON d_practice.practice_id = leads.practice_id"""

_STORED_TABLES = (
    CALLS,
    MESSAGES,
    FORMS,
    PRACTICES,
    PRIOR_BILLABLES,
    *VINTAGE_TABLES.values(),
)
_REPORTS = {
    "lead_deliveries": """
        SELECT acct AS af_acct, call_date AS lead_delivery_date, practice_id, callerid, caller_name,
            phone AS caller_phone, connected AS processed, history AS af_logs, dispo AS af_dispo,
            '{message_code}' AS delivery_code
        FROM {db}.af_message_data WHERE practice_id != 0 AND callerid IS NOT NULL
        UNION ALL
        SELECT af_acct, lead_delivery_date, practice_id, af_msg_id, lead_name, lead_phone,
            submitted, NULL, NULL, '{form_code}'
        FROM {db}.f_lead_email_form
        WHERE practice_id IS NOT NULL AND lead_name IS NOT NULL
            AND af_acct IS NOT NULL AND af_msg_id IS NOT NULL""",
    # AQE handles skewed caller keys in left and anti joins, but not in full outer joins.
    "call_deliveries": """
        WITH {calls_and_deliveries}, pairs AS (
            SELECT * FROM calls LEFT JOIN deliveries ON {same_caller}
            UNION ALL
            SELECT NULL, NULL, NULL, NULL, NULL, NULL, * FROM unmatched
        )
        SELECT * EXCEPT (af_acct, callerid) FROM pairs""",
    # AQE also skips skew handling for a join fed directly by an aggregate, hence the hint.
    "call_summary": """
        WITH {calls_and_deliveries}, per_caller AS (
            SELECT /*+ REBALANCE */ af_acct, callerid, {summary_lists}
            FROM deliveries GROUP BY af_acct, callerid
        )
        SELECT att_af_acct AS af_group, call_date AS connect_date,
            substring(string(att_connected), 12, 8) AS connect_time, att_callerid AS caller_number,
            toll_af_acct AS toll_dialed, att_caller_state, per_caller.* EXCEPT (af_acct, callerid)
        FROM (SELECT DISTINCT * FROM calls) LEFT JOIN per_caller ON {same_caller}
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL, NULL, *
        FROM (SELECT {summary_lists} FROM unmatched HAVING count(*) > 0)""",
    "delivery_history": """
        SELECT af_acct, lead_delivery_date, af_prac_id AS practice_id, callerid, caller_name,
            {local_processed} AS processed, delivery_code,
            NULL AS af_dispo, NULL AS af_logs, NULL AS caller_phone
        FROM {db}.prior_billables WHERE lead_delivery_date < DATE '{cutover}'
        UNION ALL
        SELECT af_acct, lead_delivery_date, practice_id, callerid, caller_name,
            processed, delivery_code, af_dispo, af_logs, caller_phone
        FROM {db}.lead_deliveries WHERE lead_delivery_date >= DATE '{cutover}'""",
    "billable_leads": """
        SELECT first_lead_delivery_date, af_acct, callerid, caller_names, practice_id, af_practice,
            caller_phones, lead_delivery_dates, delivery_codes, processed, af_dispos, af_logs
        FROM (
            SELECT af_acct, callerid, practice_id,
                min(lead_delivery_date) AS first_lead_delivery_date, {lead_lists}
            FROM {db}.delivery_history GROUP BY af_acct, callerid, practice_id
        )
        LEFT JOIN (SELECT DISTINCT practice_id, af_practice FROM {db}.d_practice)
            USING (practice_id)""",
}

_CALLS_AND_DELIVERIES = """
    calls AS (
        SELECT call_date, {local_connected} AS att_connected, number_orig AS att_callerid,
            number_dial AS toll_af_acct, acct_af AS att_af_acct, state AS att_caller_state
        FROM {db}.att_data
    ), deliveries AS (
        SELECT live.af_acct, callerid, practice_id, af_practice, lead_ref_id AS client_lead_id,
            lead_company AS client_comp_name, lead_delivery_date, caller_phone, caller_name,
            delivery_code, processed, af_dispo, af_logs
        FROM {db}.lead_deliveries live LEFT JOIN {db}.d_practice USING (practice_id)
    ), unmatched AS (
        SELECT * FROM deliveries
        ANTI JOIN (SELECT DISTINCT att_af_acct, att_callerid FROM calls) ON {same_caller}
    )"""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _wall_clock_sql(timestamp_col: str, zone: str) -> str:
    micros = f"unix_micros(from_utc_timestamp({timestamp_col}, '{zone}'))"
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * {micros}"


def _distinct_lists_sql(columns_by_alias: dict[str, str]) -> str:
    return ", ".join(
        f"if(count({column}) > 0, sort_array(collect_set({column})), NULL) AS {alias}"
        for alias, column in columns_by_alias.items()
    )


def _table_version_sql(tables: StoredTables, name: str) -> str:
    """Build a query that reads the data folders of a table's pinned version."""
    table = tables.warehouse.table(name)
    manifest = table.manifest(tables.versions[name])
    if manifest.folders:
        root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table.location.qualified_path())
        relation = "parquet." + _quote_identifier(
            root + "/{" + ",".join(manifest.folders) + "}"
        )
    else:
        schema = StructType.fromJson(manifest.schema).simpleString()
        relation = f"inline(CAST(array() AS array<{schema}>))"
    if name != CALLS:
        return f"SELECT * FROM {relation}"
    duration_query = f"SELECT *, bigint(duration) AS duration_seconds FROM {relation}"
    return f"SELECT {', '.join(CALL_COLUMNS)} FROM ({duration_query})"


def register_catalog_objects(
    tables: StoredTables, namespace: str, cutover: str
) -> None:
    """Create or replace catalog views for the five tables, two vintage tables and five reports."""
    spark = tables.warehouse.spark
    db = _quote_identifier(namespace)
    params = {
        "db": db,
        "cutover": cutover,
        "message_code": MESSAGE_CODE,
        "form_code": FORM_CODE,
        "same_caller": "att_af_acct = af_acct AND att_callerid = callerid",
        "local_connected": _wall_clock_sql("connected", tables.zone),
        "local_processed": _wall_clock_sql("processed", tables.zone),
        "summary_lists": _distinct_lists_sql(SUMMARY_LISTS),
        "lead_lists": _distinct_lists_sql(LEAD_ARRAY_COLUMNS),
    }
    params["calls_and_deliveries"] = _CALLS_AND_DELIVERIES.format(**params)
    queries = {name: _table_version_sql(tables, name) for name in _STORED_TABLES}
    queries |= {name: template.format(**params) for name, template in _REPORTS.items()}

    catalog_path = (tables.warehouse.location / "_catalog").qualified_path()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {db} LOCATION {catalog_path!r}")
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {query}")


def run_sql(spark: SparkSession, sql: str, namespace: str = NAMESPACE) -> DataFrame:
    """Run SQL that references the published tables and views by unqualified name.

    Each is registered as a session temp view that always reflects its catalog counterpart.
    """
    for name in (*_STORED_TABLES, *_REPORTS):
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS TABLE {_quote_identifier(namespace)}.{name}"
        )
    return spark.sql(sql)
