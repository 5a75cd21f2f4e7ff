"""Tokenizer loading and text encoding, with a per-task cache for repeated words.

Byte-level BPE never merges across a boundary where whitespace follows non-whitespace, or
punctuation follows a letter. Texts are split into chunks at these boundaries, so a task can
tokenize each distinct chunk once and cache the result.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from ringledger.llm.batches import (
    TextKernel,
    to_byte_buffer,
    from_byte_buffer,
    apply_text_kernel,
)

DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 0
# Token ids are stored in Spark binary columns as packed integers of this dtype.
ID_TYPE = np.dtype("<u4")

# Together these limits keep each task's chunk cache under about 100 MB.
_REMEMBERED_CHUNKS = 500_000
_REMEMBERED_LENGTH = 32

_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,-./:;?'))
# Latin, Greek and Cyrillic letters, which are classified the same in all Unicode versions.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, range(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file, broadcast to the executors."""

    content: Broadcast
    id_count: int
    is_byte_level_bpe: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "TokenizerFile":
        """Load a local tokenizer file, by default :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = file.read_text(encoding="utf-8")
        spec = json.loads(content)
        id_count = max(
            [len(spec["model"]["vocab"]), *(t["id"] + 1 for t in spec["added_tokens"])]
        )
        return cls(
            spark.sparkContext.broadcast(content), id_count, _is_byte_level_bpe(spec)
        )

    def open(self) -> Tokenizer:
        """Build a single-threaded tokenizer for use in a task, without truncation or padding."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each full ``text`` with its token ``ids`` plus :data:`END_ID`. Runs in a task."""
        make_encoder = (
            _make_chunk_encoder if self.is_byte_level_bpe else _make_whole_text_encoder
        )
        encode = make_encoder(self.open())
        end_token = _serialize_ids([END_ID])
        return apply_text_kernel(
            batches,
            "ids",
            lambda texts: pc.binary_join_element_wise(encode(texts), end_token, b""),
        )


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids packed in a binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def _is_byte_level_bpe(spec: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, with no option that spans chunks."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
        and all(
            len(split_chunks(pa.array([t["content"]]))[0]) == 1
            for t in spec["added_tokens"]
        )
    )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where a space, newline or punctuation ends a word. Return chunks and text offsets."""
    data, text_offsets = to_byte_buffer(texts)
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
    maybe_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[(prev1 > ord(" ")) & ~maybe_whitespace]] = True
    punct_idx = np.flatnonzero(_IS_PUNCTUATION[data])
    prev_lower = data.take(punct_idx - 1, mode="clip") | 0x20
    is_boundary[punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, offsets, pa.string()), np.searchsorted(
        offsets, text_offsets
    )


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    data, offsets = to_byte_buffer(words)
    mapped = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    return [mapped[start:end] for start, end in pairwise(offsets.tolist())]


class ChunkCache:
    """A per-task cache that computes a chunk's value on a cache miss.

    Most chunks are a single plain word and need no pre-tokenization. These are passed to
    ``word_fn`` in the vocabulary's byte-level form; the rest are passed to ``text_fn`` unchanged.
    """

    def __init__(self, word_fn: Callable, text_fn: Callable, kind: pa.DataType):
        self._of_word = word_fn
        self._of_text = text_fn
        self._kind = kind
        self._known = {}

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every chunk in ``texts``, and each text's offsets into the values."""
        chunks, offsets = split_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        values = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        misses = np.flatnonzero(np.equal(values, None))
        values[misses] = self._compute(chunks.dictionary.take(misses))
        if len(self._known) > _REMEMBERED_CHUNKS:
            self._known, misses = {}, slice(None)
        new_entries = zip(distinct[misses], values[misses])
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= _REMEMBERED_LENGTH
        )
        return pa.array(values, self._kind).take(chunks.indices), offsets

    def _compute(self, chunks: pa.Array) -> np.ndarray:
        is_word = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = _to_byte_level_strings(chunks.filter(is_word))
        others = chunks.filter(~is_word).to_pylist()
        values = np.empty(len(chunks), object)
        values[is_word] = np.fromiter(map(self._of_word, words), object)
        values[~is_word] = np.fromiter(map(self._of_text, others), object)
        return values


def _serialize_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _make_chunk_encoder(tokenizer: Tokenizer) -> TextKernel:
    tokenize_word = tokenizer.model.tokenize
    cache = ChunkCache(
        lambda word: _serialize_ids([token.id for token in tokenize_word(word)]),
        lambda text: _serialize_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        ),
        pa.large_binary(),
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, text_offsets = cache.look_up(texts)
        data, chunk_offsets = to_byte_buffer(ids)
        return from_byte_buffer(data, chunk_offsets[text_offsets], pa.binary())

    return encode


def _make_whole_text_encoder(tokenizer: Tokenizer) -> TextKernel:
    def encode(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [_serialize_ids(encoding.ids) for encoding in encodings], pa.binary()
        )

    return encode
