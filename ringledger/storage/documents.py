"""Write single-file JSON documents for downstream consumers.

A document is written as sorted text lines, one per entry, and the part files are then
concatenated. No task or row ever holds the entire document.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    substr,
    to_json,
    when,
)

from ringledger.storage.filesystem import Location


def _write_objects(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    delimiters: Sequence[str],
    target: Location,
) -> None:
    """Write one JSON object per column in ``values``, enclosed by consecutive ``delimiters``."""
    members = [
        when(isnotnull(value), to_json(create_map(col(key).cast("string"), value)))
        for value in values
    ]
    first_keys_df = df.agg(
        array(*[F.min(when(isnotnull(v), col(key))) for v in values])
    )
    entries_df = df.select(col(key).alias("key"), posexplode(array(*members))).dropna()
    comma = when(col("key") > get(first_keys_df.scalar(), "pos"), ",").otherwise("")
    member_text = substr("col", lit(2), length("col") - 2)
    lines_df = entries_df.withColumn("col", concat(comma, member_text)).unionByName(
        df.sparkSession.tvf.posexplode(lit(list(delimiters))), allowMissingColumns=True
    )
    with target.parent().working_subfolder("_draft") as staging_dir:
        parts_dir = staging_dir / "parts"
        merged_file = staging_dir / "document"
        lines_df.orderBy("pos", "key").select("col").write.text(
            parts_dir.path, compression="none"
        )
        merged_file.create_from(
            [parts_dir / name for name in parts_dir.names() if name.startswith("part-")]
        )
        merged_file.move_over(target)


def write_flat_object(df: DataFrame, key: str, value: str, target: Location) -> None:
    """Overwrite ``target`` with a ``{key: value}`` object, omitting nulls. Keys must be unique."""
    _write_objects(df, key, [value], ["{", "}"], target)


def write_column_document(
    df: DataFrame,
    index: str,
    table_name: str,
    types: Mapping[str, str],
    target: Location,
) -> None:
    """Overwrite ``target`` with the table as column-oriented JSON, omitting null cells."""
    prefix = f'{{"tblnm": {json.dumps(table_name)}, "astype": {json.dumps(dict(types))}, "map": {{'
    first, *rest = (f"{json.dumps(name)}: {{" for name in types)
    delimiters = [prefix + first, *(f"}}, {opening}" for opening in rest), "}}}"]
    _write_objects(df, index, list(types), delimiters, target)
