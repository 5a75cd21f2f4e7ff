"""Export the client workbook's sheets as two JSON lookups and read them back as loader inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, from_json, lit, sha

from ringledger.functions.filenames import PRACTICE_LOOKUPS, TOLL_LOOKUPS
from ringledger.ingest.lookups import pivot_practice_cells
from ringledger.loads.practices import PRACTICE_TYPES, PRACTICES, clean_practices
from ringledger.loads.tolls import toll_account_map
from ringledger.session import run_concurrently
from ringledger.sources.feeds import Feeds, Source
from ringledger.sources.json_lookups import read_column_documents, read_flat_objects
from ringledger.storage.documents import write_column_document, write_flat_object
from ringledger.storage.filesystem import Location
from ringledger.storage.warehouse import Target, Warehouse

LOOKUP_FOLDER = "lookups"
PRACTICE_FILE = "practices.json"
TOLL_FILE = "tolls.json"


def write_client_maps(feeds: Feeds, folder: Location) -> None:
    """Write the practice and toll sheets as JSON lookups, overwriting any existing files."""
    practices = clean_practices(feeds.table("practice_sheet"))
    tolls = toll_account_map(feeds.spark, feeds)
    target = folder / PRACTICE_FILE
    run_concurrently(
        feeds.spark,
        lambda: write_column_document(
            practices, "row_no", PRACTICES, PRACTICE_TYPES, target
        ),
        lambda: write_flat_object(tolls, "toll", "af_acct", folder / TOLL_FILE),
    )


def with_client_maps(feeds: Feeds, folder: Location) -> Feeds:
    """Return the feeds with the practice and toll sheets read from the JSON lookups in ``folder``.

    Raises ``ValueError`` if a lookup is unreadable, since no lead would be billable without it.
    """
    paths = [(folder / name).path for name in (PRACTICE_FILE, TOLL_FILE)]
    files = feeds.spark.read.load(paths, "binaryFile").select(
        col("path").alias("file_path"), col("content").alias("file_bytes")
    )
    (cells, _), entries = run_concurrently(
        feeds.spark,
        lambda: read_column_documents(files, PRACTICE_LOOKUPS),
        lambda: read_flat_objects(files, TOLL_LOOKUPS),
    )
    if corrupt_file := cells.unreadable.union(entries.unreadable).first():
        raise ValueError(f"cannot read {corrupt_file.file_path}: {corrupt_file.reason}")
    practices = pivot_practice_cells(cells.records).withColumnRenamed(
        "practice_id", "af_prac_id"
    )
    tolls = entries.records.selectExpr(
        "position AS row_no", "text AS af_acct", "key AS toll"
    )
    digests = sorted(files.select("file_path", sha("file_bytes")).collect())
    practices_digest, tolls_digest = (digest for _, digest in digests)
    feeds = feeds.with_input("practice_sheet", practices, practices_digest)
    return feeds.with_input("toll_sheet", tolls, tolls_digest)


def export_client_maps(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Write ``lookups/practices.json`` and ``lookups/tolls.json``, and return their entries."""
    folder = Warehouse.open(spark, warehouse).location / LOOKUP_FOLDER
    write_client_maps(Feeds.open(spark, source), folder)
    practices = spark.read.text((folder / PRACTICE_FILE).path, wholetext=True).select(
        lit("practices").alias("lookup_name"),
        from_json("value", "map map<string, map<string, string>>")["map"].alias(
            "columns"
        ),
    )
    tolls = spark.read.text((folder / TOLL_FILE).path, wholetext=True).select(
        lit("tolls"),
        create_map(lit("af_acct"), from_json("value", "map<string, string>")),
    )
    return (
        practices.union(tolls)
        .select("lookup_name", explode("columns").alias("column_name", "entries"))
        .select("*", explode("entries").alias("entry_key", "entry_value"))
        .drop("entries")
    )
