"""Pack documents into training sequences, splitting only those longer than a sequence.

Pieces of equal length are interchangeable, so a single packing plan for the whole corpus is built
from the length histogram, which has at most ``capacity`` rows. Each piece is then assigned a slot
by its rank in length order. No task ever holds all the pieces of a given length.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    when,
)

from ringledger.llm.batches import counts_to_offsets, to_byte_buffer, from_byte_buffer
from ringledger.llm.linear_grouping import Fill, find_shortest_plan
from ringledger.llm.tables import deduplicate_by_id, read_table
from ringledger.llm.tokenizer import ID_TYPE, TokenizerFile
from ringledger.operators.numbering import add_global_row_number
from ringledger.storage.scratch import materialize

CAPACITY = 2048
# Candidate small-piece thresholds, as fractions of the capacity. The planner tries each one.
SMALL_SHARES = (1 / 4, 1 / 3, 2 / 5)

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


def _split_batches(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, byte_offsets = to_byte_buffer(batch["ids"])
        token_counts = np.diff(byte_offsets) // ID_TYPE.itemsize
        piece_counts = -(-token_counts // capacity)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = (
            np.arange(len(doc_index)) - counts_to_offsets(piece_counts)[doc_index]
        )
        end = (
            token_counts[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": from_byte_buffer(
                    data, counts_to_offsets(length) * ID_TYPE.itemsize, pa.binary()
                ),
            }
        )


def split_into_pieces(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document longer than ``capacity`` is split so that only its first piece can be under capacity.
    A null or empty text yields only the EOS token. Documents are deduplicated with
    :func:`deduplicate_by_id`, and other columns are ignored.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    return texts.mapInArrow(
        lambda batches: _split_batches(tokenizer.encode(batches), capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _build_slot_table(plan: list[Fill], histogram: Mapping[int, int]) -> pa.Table:
    """Assign a rank range to each run in the plan. Size scales with capacity, not corpus size."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=0))
    )
    slots, sequence_id = [], 0
    for fill in plan:
        offset = 0
        for length, repeats in fill.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * fill.sequences
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, offset, repeats)
            )
            offset += length * repeats
        sequence_id += fill.sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    groups: int = 256,
    small_fractions: Sequence[float] = SMALL_SHARES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`split_into_pieces`.

    Both are zero-based and contiguous, and other columns are preserved. Pieces of equal length are
    ordered by ``doc_id`` and ``piece``, so the result is deterministic. Increasing ``groups``
    reduces rounding waste but slows planning. Raises ``ValueError`` if any length is not between 1
    and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    plan = find_shortest_plan(histogram, capacity, groups, small_fractions)
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan, histogram))

    sort_cols = ["length", "doc_id", "piece"]
    ranked = add_global_row_number(
        pieces.select(*sort_cols), sort_cols, "rank", start=0
    )
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )
    # Build the hash table on the narrow side to avoid sorting the rows that carry token ids.
    return pieces.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids`` and ordered ``doc_ids`` and ``lengths``."""
    piece = struct("offset", "doc_id", "length", "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents and return each piece's position and the checksum of its token ids."""
    tokenizer = TokenizerFile.load(spark, tokenizer_path)
    pieces = split_into_pieces(read_table(spark, source, "documents"), tokenizer)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
