"""Flatten JSON lookup files into rows.

Lookups have dynamic keys, so there is no fixed schema. Spark's JSON functions are also
unsuitable: ``from_json`` reformats numbers and loses quoting, and ``parse_json`` rejects
duplicate keys.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, lit, size

from ringledger.functions.filenames import FilePattern
from ringledger.functions.text import parse_digits
from ringledger.operators.joins import lookup_join
from ringledger.sources.decoding import DecodeResult, Decoder, decode_files


class _ObjectPairs(list):
    """A JSON object's (key, value) pairs in file order, including duplicate keys."""


class _NumberLiteral(str):
    """The original source text of a JSON number."""


def _walk(key_path: list[bytes], value: object) -> Iterator[tuple]:
    # Encode text here so that an unpaired surrogate marks its file as corrupt.
    if isinstance(value, _ObjectPairs):
        yield key_path, "object", None
        for key, member in value:
            yield from _walk([*key_path, key.encode()], member)
    elif isinstance(value, str):
        yield key_path, (
            "number" if isinstance(value, _NumberLiteral) else "string"
        ), value.encode()
    else:
        yield key_path, "other", None


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_values(content: bytes) -> Iterator[tuple]:
    """Yield the position, key path, kind and text of each value in a JSON object."""
    document = json.loads(
        content.decode(),
        object_pairs_hook=_ObjectPairs,
        parse_int=_NumberLiteral,
        parse_float=_NumberLiteral,
        parse_constant=_reject_constant,
    )
    if not isinstance(document, _ObjectPairs):
        raise ValueError("the document is not a JSON object")
    for position, value in enumerate(_walk([], document)):
        yield position, *value


_JSON_DECODER = Decoder(
    json_values,
    "position bigint, keys array<string>, kind string, text string",
    (ValueError, RecursionError),
)


def _key(depth: int) -> Column:
    return get("keys", depth)


def read_flat_objects(files: DataFrame, pattern: FilePattern) -> DecodeResult:
    """Read ``{key: value}`` files as rows of ``position``, ``key``, ``kind`` and ``text``."""
    decoded = decode_files(files, pattern, _JSON_DECODER)
    entries_df = decoded.records.filter(size("keys") == 1).select(
        "file_path", "position", _key(0).alias("key"), "kind", "text"
    )
    return DecodeResult(entries_df, decoded.unreadable)


def read_column_documents(
    files: DataFrame, pattern: FilePattern
) -> tuple[DecodeResult, DataFrame]:
    """Read sparse tables stored as ``{"astype": {column: type}, "map": {column: {row: value}}}``.

    Returns their cells (``position``, ``column_name``, ``row_no``, ``kind``, ``text``) and
    declared types (``column_name``, ``claimed_type``). Other keys are ignored, so SQL embedded in
    a document is never executed.
    """
    decoded = decode_files(files, pattern, _JSON_DECODER)
    depth = size("keys")
    is_object = col("kind") == "object"
    in_map = _key(0) == "map"
    row_no = parse_digits(_key(2))
    is_malformed = in_map & (
        ((depth < 3) & ~is_object) | ((depth == 3) & row_no.isNull())
    )
    malformed_df = (
        decoded.records.groupBy("file_path")
        .agg(
            ((count_if(in_map) == 0) | (count_if(is_malformed) > 0)).alias(
                "is_misshapen"
            )
        )
        .filter("is_misshapen")
        .select("file_path")
    )
    valid_df = lookup_join(decoded.records, malformed_df, ["file_path"], "left_anti")
    column_name = _key(1).alias("column_name")
    cells_df = valid_df.filter(in_map & (depth == 3)).select(
        "file_path", "position", column_name, row_no.alias("row_no"), "kind", "text"
    )
    types_df = valid_df.filter((_key(0) == "astype") & (depth == 2)).select(
        "file_path", column_name, col("text").alias("claimed_type")
    )
    reason = lit("map is not shaped {column: {row: value}}")
    return (
        DecodeResult(
            cells_df, decoded.unreadable.union(malformed_df.select("*", reason))
        ),
        types_df,
    )
