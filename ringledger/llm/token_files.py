"""Arrow IPC files of fixed-length token sequences, for training data loaders to memory-map.

Documents are concatenated in ascending id order, each terminated by the EOS token, and the stream
is split into sequences. Each row of a file is one sequence:

- ``input_ids``: fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: fixed-size list of booleans, false on padding;
- ``doc_ids`` and ``doc_ends``: documents that end in the sequence, and their exclusive end offsets.

The EOS id can also occur as an ordinary token, so only ``doc_ends`` marks document boundaries. No
document spans two files. Batches are uncompressed and all but the last have the same number of
rows, so the footer gives random access to any sequence.

Pre-packed sequences use the same format, with each sequence padded individually.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from ringledger.llm import files
from ringledger.llm.batches import (
    counts_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    iter_sorted_groups,
)
from ringledger.llm.tables import deduplicate_by_id, read_table
from ringledger.llm.tokenizer import ID_TYPE, TokenizerFile, count_ids
from ringledger.storage.scratch import materialize, scratch_folder

_WRITE_RESULT_SCHEMA = (
    "name string, part bigint, start bigint, n_tokens bigint, n_documents bigint"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """File sizing options. A file rolls over after the document that reaches ``tokens_per_file``."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 27


def _id_type(tokenizer: TokenizerFile) -> np.dtype:
    return np.dtype(np.uint16 if tokenizer.id_count <= 1 << 16 else np.uint32)


def _file_schema(length: int, id_type: np.dtype) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


class _FileWriter:
    """Writes one file, buffering less than one batch of token ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: TokenFileLayout, id_type: np.dtype):
        self.layout = layout
        self.tokens = 0
        self.documents = 0
        self._schema = _file_schema(layout.sequence_length, id_type)
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_type)
        self._doc_ids = self._ends = np.empty(0, np.int64)

    def add(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Append documents until the file is full, and return the remaining ones."""
        data, offsets = to_byte_buffer(documents["ids"])
        offsets //= ID_TYPE.itemsize
        n_added = int(
            np.searchsorted(offsets[:-1], self.layout.tokens_per_file - self.tokens)
        )
        ids = data.view(ID_TYPE)[: offsets[n_added]].astype(self._ids.dtype)
        self._doc_ids = np.append(
            self._doc_ids, documents["doc_id"].to_numpy()[:n_added]
        )
        self._ends = np.append(self._ends, len(self._ids) + offsets[1 : n_added + 1])
        self._ids = np.append(self._ids, ids)
        self.tokens, self.documents = self.tokens + len(ids), self.documents + n_added
        batch_tokens = self.layout.sequence_length * self.layout.sequences_per_batch
        while len(self._ids) >= batch_tokens:
            self._write_batch(batch_tokens)
        return documents[n_added:]

    def close(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()

    def _write_batch(self, n_tokens: int) -> None:
        length = self.layout.sequence_length
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % length))
        row_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, length), "right"
        )
        n_completed = row_offsets[-1]
        doc_ends = ((self._ends[:n_completed] - 1) % length + 1).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, length),
            pa.FixedSizeListArray.from_arrays(np.arange(len(ids)) < n_tokens, length),
            pa.ListArray.from_arrays(row_offsets, self._doc_ids[:n_completed]),
            pa.ListArray.from_arrays(row_offsets, doc_ends),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_completed:]
        self._ends = self._ends[n_completed:] - n_tokens


def _write_range(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    layout: TokenFileLayout,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's sorted documents. ``start`` is a token offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    start = 0
    batches = filter(len, batches)
    remaining = next(batches, ())
    while len(remaining):
        name, sink = files.create_file(
            folder, f"tokens-{partition_id:06d}-{start:013d}", "arrow"
        )
        with sink:
            writer = _FileWriter(sink, layout, id_type)
            for batch in chain([remaining], batches):
                if len(remaining := writer.add(batch)):
                    break
            writer.close()
        row = {
            "name": name,
            "part": partition_id,
            "start": start,
            "n_tokens": writer.tokens,
        }
        yield pa.RecordBatch.from_pylist([row | {"n_documents": writer.documents}])
        start += writer.tokens


def _publish(write_results: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks and publish the manifest, with ``start`` as a global token offset."""
    write_results = materialize(write_results)
    # One row per part, regardless of the number of documents.
    part_totals = write_results.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    part_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    with_offsets = write_results.join(
        part_totals.select("part", part_offset.alias("before")), "part"
    )
    start = (col("before") + col("start")).alias("start")
    files.write_manifest(
        with_offsets.select("name", start, "n_tokens", "n_documents"), folder
    )
    return files.read_manifest(write_results.sparkSession, folder)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize documents into files in a shared folder, and return the folder's manifest.

    The manifest lists each file's ``path``, ``n_documents``, ``n_tokens`` and ``start``, the number
    of tokens in all preceding files. Texts are shuffled once, to range-partition them by id.

    A null or empty text yields only the EOS token. Documents are deduplicated with
    :func:`deduplicate_by_id`, and other columns are ignored. Empty input produces no token files.
    """
    folder = files.prepare_folder(documents.sparkSession, folder)
    id_type = _id_type(tokenizer)
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_results = sorted_texts.mapInArrow(
        lambda batches: _write_range(
            tokenizer.encode(batches), folder, layout, id_type
        ),
        _WRITE_RESULT_SCHEMA,
    )
    return _publish(write_results, folder)


def _build_padded_sequences(
    pieces: pa.RecordBatch, length: int, id_type: np.dtype
) -> list[pa.Array]:
    """Build the columns of one output batch from the sorted pieces of complete sequences."""
    data, byte_offsets = to_byte_buffer(pieces["ids"])
    ends = pieces["offset"].to_numpy() + np.diff(byte_offsets) // ID_TYPE.itemsize
    if ends.max() > length:
        raise ValueError(
            f"a sequence of {ends.max()} tokens does not fit a length of {length}"
        )
    row_offsets = counts_to_offsets(
        np.unique(pieces["sequence_id"].to_numpy(), return_counts=True)[1]
    )
    mask = (np.arange(length) < ends[row_offsets[1:] - 1, None]).ravel()
    ids = np.zeros(len(mask), id_type)
    ids[mask] = data.view(ID_TYPE)
    return [
        pa.FixedSizeListArray.from_arrays(ids, length),
        pa.FixedSizeListArray.from_arrays(mask, length),
        pa.ListArray.from_arrays(row_offsets, pieces["doc_id"]),
        pa.ListArray.from_arrays(row_offsets, ends.astype(np.int32)),
    ]


def _write_packed_parts(
    batches: Iterable[pa.RecordBatch], folder: str, length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Write one file per ``part`` from a partition's sorted pieces, one ``batch`` at a time."""
    schema = _file_schema(length, id_type)
    batch_groups = iter_sorted_groups(batches, "batch")
    for part, part_batches in groupby(
        batch_groups, lambda pieces: pieces["part"][0].as_py()
    ):
        name, sink = files.create_file(folder, f"packed-{part:09d}", "arrow")
        row = {"name": name, "part": part, "start": 0, "n_tokens": 0, "n_documents": 0}
        with sink, pa.ipc.new_file(sink, schema) as writer:
            for pieces in part_batches:
                batch = pa.record_batch(
                    _build_padded_sequences(pieces, length, id_type), schema=schema
                )
                writer.write_batch(batch)
                row["n_tokens"] += batch["attention_mask"].flatten().true_count
                row["n_documents"] += len(pieces)
        yield pa.RecordBatch.from_pylist([row])


def write_packed_files(
    packed: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Write the output of ``packing.pack_pieces`` as padded sequences, and return the manifest.

    Reading the files in ``start`` order yields the sequences in id order. Every file but the last
    has the same number of sequences: as many full batches as fit in ``tokens_per_file``, and at
    least one. Each piece counts as a document. Other columns are ignored, and empty input produces
    no token files. If a sequence exceeds the layout's length, the job fails without publishing.
    """
    folder = files.prepare_folder(packed.sparkSession, folder)
    length = layout.sequence_length
    id_type = _id_type(tokenizer)
    batches_per_file = max(
        layout.tokens_per_file // (length * layout.sequences_per_batch), 1
    )
    assigned_pieces = packed.select(
        "doc_id", "sequence_id", "offset", "ids"
    ).selectExpr(
        "*",
        f"sequence_id DIV {layout.sequences_per_batch} AS batch",
        f"sequence_id DIV {layout.sequences_per_batch * batches_per_file} AS part",
    )
    sorted_pieces = assigned_pieces.repartition("part").sortWithinPartitions(
        "sequence_id", "offset"
    )
    write_results = sorted_pieces.mapInArrow(
        lambda batches: _write_packed_parts(batches, folder, length, id_type),
        _WRITE_RESULT_SCHEMA,
    )
    return _publish(write_results, folder)


class TokenFile:
    """Random-access reader for one file's sequences, given a ``path`` from the manifest."""

    def __init__(self, path: str):
        self._source = files.open_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))
        full_batches = self._reader.num_record_batches - 1
        self._rows = full_batches * self._batch_rows + len(
            self._reader.get_batch(full_batches)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask. For a local file, both are memory-mapped views."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents in batches of ``doc_id``, ``start`` and ``ids``."""
        length = self._reader.schema.field("input_ids").type.list_size
        pending_ids = np.empty(0, ID_TYPE)
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            mask = batch["attention_mask"].flatten()
            unpadded_ids = batch["input_ids"].flatten().filter(mask)
            row_offsets = counts_to_offsets(
                mask.to_numpy(zero_copy_only=False).reshape(-1, length).sum(axis=1)
            )
            row_index = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            ends = (
                len(pending_ids)
                + row_offsets[row_index]
                + batch["doc_ends"].flatten().to_numpy()
            )
            doc_offsets = np.append(0, ends)
            ids = np.concatenate((pending_ids, unpadded_ids.to_numpy()), dtype=ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + doc_offsets[:-1],
                    "ids": from_byte_buffer(
                        ids, doc_offsets * ID_TYPE.itemsize, pa.binary()
                    ),
                }
            )
            pending_ids = ids[doc_offsets[-1] :]
            start = start + doc_offsets[-1]


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            with TokenFile(entry["path"]) as file:
                yield from file.documents(entry["start"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, global token offset ``start`` and ``ids``."""
    manifest = files.repartition_by_file(
        files.read_manifest(spark, folder).select("path", "start")
    )
    return manifest.mapInArrow(_read_files, "doc_id bigint, start bigint, ids binary")


def token_file_index(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read them back for their offsets and checksums."""
    folder = folder or scratch_folder(spark, "tokens")
    tokenizer = TokenizerFile.load(spark, tokenizer_path)
    write_token_files(read_table(spark, source, "documents"), folder, tokenizer)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
