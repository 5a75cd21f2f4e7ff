"""Test token counts and token files against the tokenizer library's encoding of unsplit texts."""

import os
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ringledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ringledger.llm.token_counts import (
    count_bpe_tokens,
    count_tokens,
    document_token_counts,
)
from ringledger.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    token_file_index,
    write_packed_files,
    write_token_files,
)
from ringledger.llm.tokenizer import ID_TYPE, TokenizerFile
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_sample_columns,
    with_conflicting_columns,
)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts that stress pre-tokenization boundaries."""
    rng = Random(1)
    parts = [*"   \n\n\t\r\x0b\x1c\x85    　­́"]
    parts += ".,!?'-#<|>a1Zé×ÿɏςяß日😀"
    parts += ["'s", "'ll", "the", " the", "<|endoftext|>", "..."]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def build_expected_token_stream(rows: list[tuple], encode) -> list[tuple]:
    encoded = {doc_id: [*encode(text), 0] for doc_id, text in sorted(rows)}
    starts = accumulate(map(len, encoded.values()), initial=0)
    serialized = (np.array(ids, ID_TYPE).tobytes() for ids in encoded.values())
    return list(zip(encoded, starts, serialized))


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_bpe_tokens("", {}) == 0
    assert count_bpe_tokens("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1


def test_token_counts_for_edge_case_rows(spark, tokenizer, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(4000),
        " a" * 512,
        " a" * 513,
        generate_text(1, 50_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    counts_df = count_tokens(
        with_conflicting_columns(create_dataframe(spark, rows)), tokenizer
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert_same_rows(counts_df, [(*row, row[2] > 512) for row in expected_sizes])


def test_token_ids_are_correct_when_chunk_cache_overflows(
    tokenizer, ids_of, monkeypatch
):
    monkeypatch.setattr("ringledger.llm.tokenizer._REMEMBERED_CHUNKS", 300)
    texts = generate_fuzz_texts(4000)
    encoded = tokenizer.encode(pa.table({"text": texts}).to_batches(100))
    values = pa.Table.from_batches(encoded)["ids"].to_pylist()
    ids = [np.frombuffer(value, ID_TYPE).tolist() for value in values]
    assert ids == [[*ids_of(text), 0] for text in texts]


def test_non_byte_level_tokenizer_supports_encoding_but_not_counting(spark):
    word_tokenizer = TokenizerFile.load(
        spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    (batch,) = word_tokenizer.encode([pa.record_batch({"text": ["Two  Words."]})])
    expected = word_tokenizer.open().encode("Two  Words.", add_special_tokens=False).ids
    assert np.frombuffer(batch["ids"][0].as_py(), ID_TYPE).tolist() == [*expected, 0]
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_dataframe(spark, []), word_tokenizer)


def test_token_files_round_trip_documents_and_sequences(
    spark, tokenizer, ids_of, tmp_path, several_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        "! ! !",
        generate_text(1, 3000),
        *[" a" * size for size in (7, 15, 23, 24, 8)] * 5,
    ]
    rows = list(zip(Random(2).sample(range(-99, 99), len(texts)), texts))
    output_dir = tmp_path / "a b"
    documents_df = with_conflicting_columns(
        create_dataframe(spark, [*rows, *rows[:4], (None, "no id")])
    )
    manifest = write_token_files(
        documents_df, str(output_dir), tokenizer, TokenFileLayout(8, 3, 100)
    ).collect()
    (output_dir / "tokens-of-a-lost-attempt.arrow").write_bytes(b"cut off")
    expected = build_expected_token_stream(rows, ids_of)
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    stream = []
    for entry in sorted(manifest, key=lambda row: row.start):
        with TokenFile(entry.path) as file:
            for ids, mask in file:
                assert len(ids) == len(mask) == 8 and not ids.flags.owndata
                stream += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert len(manifest) > 3
    assert np.array(stream, ID_TYPE).tobytes() == b"".join(ids for *_, ids in expected)
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(output_dir), tokenizer)


def test_packed_sequences_are_padded_and_masked(
    spark, tokenizer, tmp_path, several_partitions
):
    texts = [*EDGE_CASE_TEXTS, *[" a" * size for size in (8, 9, 10, 15)] * 9]
    packed_df = pack_pieces(
        split_into_pieces(create_dataframe(spark, enumerate(texts)), tokenizer, 16), 16
    )
    input_df = packed_df.withColumns({"part": lit("x"), "batch": lit("x")})
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="does not fit"):
        write_packed_files(
            input_df, f"{output_dir}/short", tokenizer, TokenFileLayout(8)
        )
    manifest = write_packed_files(
        input_df, output_dir, tokenizer, TokenFileLayout(16, 5, 250)
    ).collect()

    sequences, sequence_counts = [], []
    for entry in sorted(manifest, key=lambda row: row.start):
        with TokenFile(entry.path) as file:
            sequence_counts.append(len(file))
            sequences += [
                ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in file
            ]
    expected = [row.ids for row in sorted(assemble_sequences(packed_df).collect())]
    assert [ids.astype(ID_TYPE).tobytes() for ids in sequences] == expected
    assert (
        set(sequence_counts[:-1]) == {15}
        and sum(len(ids) < 16 for ids in sequences) > 1
    )

    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    starts = accumulate((piece.length for piece in pieces), initial=0)
    stream = [(piece.doc_id, start, piece.ids) for piece, start in zip(pieces, starts)]
    assert_same_rows(read_token_files(spark, output_dir), stream)
    assert (
        write_packed_files(
            packed_df.limit(0), f"{output_dir}/none", tokenizer
        ).collect()
        == []
    )


def test_handles_empty_input(spark, tokenizer, tmp_path):
    assert count_tokens(create_dataframe(spark, []), tokenizer).collect() == []
    assert (
        write_token_files(
            create_dataframe(spark, []), str(tmp_path), tokenizer
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_index_and_token_counts_match_reference(spark, sample_feeds, ids_of):
    stream = build_expected_token_stream(
        read_sample_columns(sample_feeds, "documents", "doc_id", "text"), ids_of
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids)) for doc_id, start, ids in stream
    ]
    assert_same_rows(token_file_index(spark, sample_feeds), expected)
    counts_df = document_token_counts(spark, sample_feeds).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df, [(doc_id, n_tokens - 1) for doc_id, _, n_tokens, _ in expected]
    )
