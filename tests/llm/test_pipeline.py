"""Test that each corpus pipeline stage removes exactly the test data it targets."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, write_tables


def test_each_stage_removes_its_targets_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    langs = ["en", "de", "fr"] * 6
    clean_docs = [
        (i, generate_text(rng, 3000, lang), lang) for i, lang in enumerate(langs)
    ]
    clean_docs += [
        (18, generate_text(rng, 20_000), None),
        (19, generate_text(rng, 4, "fr"), "fr"),
    ]
    passage = generate_text(rng, 51, "de")
    benchmark_text = generate_text(rng, 25)
    prefix = generate_text(rng, 50)
    suffix = generate_text(rng, 50)
    unknown_lang_docs = [
        (20, None, "en"),
        (21, "", None),
        (22, "404 - 17 %", "en"),
        (23, "ωω ψ", None),
    ]
    duplicate_docs = [
        (30, clean_docs[0][1], "en"),
        (31, f"{clean_docs[3][1]} more", "en"),
        clean_docs[5],
    ]
    repeated_passage_docs = [
        (40, f"{prefix}<{passage}", "en"),
        (41, f"{passage}>{suffix}", "en"),
    ]
    repeated_passage_docs.append((42, f"{passage}! {generate_text(rng, 5)}", "de"))
    contaminated_docs = [
        (50, f"{generate_text(rng, 70)} {benchmark_text.upper()}.", "en")
    ]
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text, lang in [
            *clean_docs,
            *unknown_lang_docs,
            *duplicate_docs,
            *repeated_passage_docs,
            *contaminated_docs,
        ]
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    packed_chunks = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    input_table = pq.read_table(f"{data_dir}/documents.parquet")
    remaining_ids = set(input_table["doc_id"].to_pylist())
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22, 23}, {30, 31}, {42}, {50}]
    ):
        stage_output = pq.read_table(f"{tmp_path}/out/{stage_name}")
        remaining_ids -= removed_ids
        assert stage_output.schema.equals(input_table.schema)
        assert set(stage_output["doc_id"].to_pylist()) == remaining_ids
    output_rows = stage_output.sort_by("doc_id").to_pylist()
    assert output_rows[: len(clean_docs)] == input_table.to_pylist()[: len(clean_docs)]
    deduplicated = [
        (row["text"], row["n_chars"]) for row in output_rows[len(clean_docs) :]
    ]
    assert deduplicated == [
        (text, len(text)) for text in (f"{prefix}<{passage}", f">{suffix}")
    ]
    assert {row.doc_id for row in packed_chunks} == remaining_ids
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in packed_chunks
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("suffix_array_dedup", [1, 2, 3, 4]),
        ("benchmark_decontamination", [1, 2, 3, 3]),
        ("best_fit_packing", [1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_special_column_names(
    spark, tmp_path, name, kept
):
    texts = {1: None, 2: "", 3: "said twice", 4: "a leaked item"}
    rows = [("x", doc_id, texts[doc_id], None, "y") for doc_id in (1, 2, 3, 3, 4)]
    schema = "`a.b` string, doc_id long, text string, lang string, `row``` string"
    docs_df = spark.createDataFrame(rows, schema)
    data_dir = write_tables(tmp_path, benchmark=[(1, "item")])

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    actual = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in actual] == kept
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes and set(map(tuple, actual)) <= set(
            rows
        )


def test_empty_corpus_produces_no_sequences(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
