"""Test importance resampling against whole-text n-gram counts that ignore line boundaries."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from boretrace.llm import importance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_tokenize,
    generate_text,
    write_tables,
)


def reference_weights(
    rows: list, target_texts: list, max_ngram: int, num_buckets: int
) -> dict[int, tuple]:
    """Return (word count, feature count, importance weight) for each document ID."""

    def hash_ngrams(text: str | None) -> list[int]:
        words = reference_tokenize(text)
        return [
            zlib.crc32(" ".join(words[start : start + size]).encode()) % num_buckets
            for size in range(1, max_ngram + 1)
            for start in range(len(words) - size + 1)
        ]

    features_by_doc = defaultdict(list)
    word_counts = Counter()
    for doc_id, text in rows:
        features_by_doc[doc_id] += hash_ngrams(text)
        word_counts[doc_id] += len(reference_tokenize(text))
    source_counts = Counter(
        bucket for features in features_by_doc.values() for bucket in features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        x: math.floor(
            1000
            * math.log(
                (target_counts[x] + 1)
                * source_total
                / ((source_counts[x] + 1) * target_total)
            )
        )
        for x in source_counts
    }
    return {
        doc_id: (
            word_counts[doc_id],
            len(features),
            sum(map(log_ratios.get, features)) // (len(features) or 1),
        )
        for doc_id, features in features_by_doc.items()
    }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(31)
    common_lines = [
        "",
        "",
        "...",
        "Home",
        "read MORE",
        "a b c\r",
        generate_text(rng, 12),
    ]

    def generate_document(lang: str) -> str:
        lines = [generate_text(rng, rng.randrange(9), lang) for _ in range(6)]
        return "\n".join(rng.choices(lines + common_lines, k=rng.randrange(16)))

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "one\nword\nper\nline\n" * 300,
    ]
    texts += [generate_document(lang) for lang in ["en", "de", "fr"] * 60]
    rows = [*enumerate([*texts, texts[20]]), (21, texts[21]), (22, "more\nof it")]
    return rows, [None, "", *[generate_document("fr") for _ in range(30)]]


def test_importance_sample_matches_reference(spark, corpus, tmp_path):
    rows, target_texts = corpus
    weights = reference_weights(rows, target_texts, 1, 10_000)
    scores = {}
    for doc_id, (_, _, weight) in weights.items():
        id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scores[doc_id] = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
    eligible = sorted((-scores[i], i) for i in weights if weights[i][0] >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(eligible[: len(eligible) // 10], 1)}

    data_dir = write_tables(
        tmp_path, documents=[*rows, (None, "a")], benchmark=enumerate(target_texts)
    )
    result_df = importance.importance_sample(spark, data_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    expected = [(i, *weights[i][1:], scores[i], ranks.get(i)) for i in scores]
    assert sorted(result_df.collect()) == expected


def test_ngrams_span_short_and_empty_lines(spark, corpus, salted_joins):
    rows, target_texts = corpus
    documents_df = spark.createDataFrame(rows, "doc_id int, text string")
    target_df = spark.createDataFrame(zip(target_texts), "text string")
    actual = importance.compute_importance_weights(
        documents_df, target_df, longest_ngram=4, buckets=997
    ).collect()
    assert {row[0]: row[1:] for row in actual} == reference_weights(
        rows, target_texts, 4, 997
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    weights_df = spark.createDataFrame(
        [(i, 5, 0) for i in range(9)], ["doc_id", "n_words", "weight"]
    )
    noise_df = importance.sample_by_weight(weights_df, percent=0)
    tied_df = importance.sample_by_weight(
        noise_df.withColumn("weight", -noise_df.score), percent=50
    )
    expected = [(i, 0, i + 1 if i < 4 else None) for i in range(9)]
    assert sorted(tied_df.select("doc_id", "score", "rank").collect()) == expected


def test_empty_input_returns_empty_sample(spark, no_corpus):
    assert importance.importance_sample(spark, no_corpus).collect() == []
