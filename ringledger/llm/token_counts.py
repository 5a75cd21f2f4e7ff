"""Exact byte-pair encoding (BPE) token counts, computed without generating token ids.

Each word starts as a linked list with one symbol per byte. A min-heap holds the adjacent pairs that
the vocabulary can merge, ordered by rank. Each merge removes one symbol, so the token count is the
number of bytes minus the number of merges. A word of n bytes takes O(n log n) time.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from ringledger.llm.batches import TextKernel, counts_to_offsets, map_texts
from ringledger.llm.tables import read_table
from ringledger.llm.tokenizer import ChunkCache, TokenizerFile

TOKEN_LIMIT = 512


def count_bpe_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the symbols left in a word after BPE merges. Rank ties go to the leftmost pair."""
    get_rank = ranks.get
    heap = [
        (r, pos)
        for pos, r in enumerate(map(get_rank, pairwise(word)), 1)
        if r is not None
    ]
    heapify(heap)
    # None is a sentinel for both ends and for removed symbols. It is never part of a ranked pair.
    symbols = [None, *word, None]
    prev_links = list(range(-1, len(word) + 1))
    next_links = list(range(1, len(word) + 3))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        next_links[left], prev_links[next_pos] = next_pos, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_pos], merged))) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := get_rank((merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, left))
    return len(word) - n_merges


def _make_count_kernel(spec: dict) -> TextKernel:
    raw_merges = spec["model"]["merges"]
    merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    special_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk(chunk: str) -> int:
        parts = split_on_special_tokens(chunk)
        n_tokens = len(parts) - 1
        for part in parts:
            for word, _ in pre_tokenize(part):
                n_tokens += count_bpe_tokens(word, ranks)
        return n_tokens

    cache = ChunkCache(
        lambda word: count_bpe_tokens(word, ranks), count_chunk, pa.int64()
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        counts, text_offsets = cache.look_up(texts)
        return pa.array(np.diff(counts_to_offsets(counts.to_numpy())[text_offsets]))

    return count_batch


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each input row.

    A null or empty text has zero bytes and tokens, and a special token counts as one token. Null
    and duplicate ids pass through, and other columns are ignored. No shuffle is required.
    """
    if not tokenizer.is_byte_level_bpe:
        raise ValueError("token counts need a plain byte-level BPE tokenizer")
    n_tokens = map_texts(
        "text",
        lambda: _make_count_kernel(json.loads(tokenizer.content.value)),
        "bigint",
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    counts = documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the token limit."""
    tokenizer = TokenizerFile.load(spark, tokenizer_path)
    return count_tokens(read_table(spark, source, "documents"), tokenizer)
