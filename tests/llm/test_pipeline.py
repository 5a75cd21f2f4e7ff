"""Test that each corpus pipeline stage filters out exactly the documents it targets."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_words,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(1, 30)
CLEAN_DOCS = {i: generate_text(i, 30 + 5 * i) for i in range(10, 50)} | {
    50: generate_text(50, 20_000)
}
LOW_QUALITY_DOCS = {
    i: generate_text(i, 100).replace(" ", "### ") for i in range(100, 120)
} | {120: None, 121: ""}
SHORT_DOCS = {200: generate_text(200, 19)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[20], 301: replace_words(CLEAN_DOCS[40], 50)}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 90)} {BENCHMARK_ITEM} {generate_text(401, 90)}"
}


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(documents: list[tuple]) -> str:
        labels = [
            (doc_id, int(doc_id in CLEAN_DOCS))
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ] + [(None, 1), (400, None)]
        tables = {
            "documents": with_conflicting_columns(create_dataframe(spark, documents)),
            "labels": create_dataframe(spark, labels, "doc_id bigint, quality int"),
            "benchmark": create_dataframe(
                spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_receives_previous_stage_output(
    spark, corpus_of, ids_of, monkeypatch
):
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | SHORT_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (10, CLEAN_DOCS[10]),
        (None, CLEAN_DOCS[11]),
    ]
    input_ids, input_columns = {}, set()

    def spy_on_stage(name, stage):
        def run_stage(spark, documents_df, input_dir):
            input_ids[name] = sorted(
                row.doc_id or 0 for row in documents_df.select("doc_id").collect()
            )
            input_columns.add(tuple(documents_df.columns))
            return stage(spark, documents_df, input_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, corpus_of(rows)).collect()
    assert len(input_columns) == 1
    assert input_ids["quality_rules"] == [
        0,
        10,
        *CLEAN_DOCS,
        *SHORT_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
    ]
    assert input_ids["near_dedup"] == [
        0,
        10,
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
    ]
    assert input_ids["decontamination"] == [*CLEAN_DOCS, *CONTAMINATED_DOCS]
    assert input_ids["packing"] == [*CLEAN_DOCS]
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(t)) + 1 for t in CLEAN_DOCS.values()
    )


def test_handles_empty_input(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).collect() == []
