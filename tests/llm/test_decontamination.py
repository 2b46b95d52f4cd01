"""Test phrase search and benchmark contamination detection against brute-force text scans."""

import hashlib
import random
import re

import pytest

from boretrace.llm import decontamination
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def test_contamination_matches_brute_force_scan(spark, tmp_path):
    rng = random.Random(5)
    first_text = generate_text(rng, 30)
    second_text = generate_text(rng, 14, "fr")
    items = [
        (2, first_text),
        (10, first_text),
        (10, first_text),
        (3, second_text),
        (4, "Two, words!"),
        (5, "--"),
    ]
    items += [
        (6, None),
        (None, "one"),
        (7, "la " * 12),
        (8, "İSTANBUL"),
        (9, "never seen"),
    ]
    words = first_text.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 30_000)} {first_text.upper().replace(' ', ',_ ')} {second_text}",
        " ".join(words[:9]),
        " ".join(words[9:19]),
        " ".join([*words[:12], "gap", *words[12:]]),
        "la " * 25,
    ]
    rows = list(enumerate(texts))
    data_dir = write_tables(
        tmp_path, documents=[*rows, rows[-2], (None, first_text)], benchmark=items
    )

    ngram_index = {}
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(1, len(tokens) - 9) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    expected = []
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        matched_positions = set()
        leaked_ids = set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + 10, len(tokens)) + 1):
                if item_ids := ngram_index.get(tuple(tokens[start:end])):
                    matched_positions.update(range(start, end))
                    leaked_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(leaked_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(leaked_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert (
        sorted(decontamination.benchmark_contamination(spark, data_dir).collect())
        == expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(6)
    texts = [rng.choices("aaabbcd", k=rng.randrange(25)) for _ in range(40)]
    phrases = [rng.choices("abcde", k=rng.randrange(5)) for _ in range(30)]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    decontamination.build_inverted_index(documents_df, segment_bytes=90).write.parquet(
        f"{tmp_path}/index"
    )
    queries_df = spark.createDataFrame(
        list(enumerate(phrases)), "query_id int, words array<string>"
    )

    expected = []
    for doc_id, words in enumerate(texts):
        for query_id, phrase in enumerate(phrases):
            for start in (i for i, word in enumerate(words) if [word] == phrase[:1]):
                window_iter = enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                )
                ends = [
                    next((end for end, word in window_iter if word == term), None)
                    for term in phrase
                ]
                if None not in ends:
                    expected.append((doc_id, start, ends[-1], query_id))
    index_df = spark.read.parquet(f"{tmp_path}/index")
    result_df = decontamination.find_phrases(
        index_df, queries_df, slop, block_phrases=8, broadcast_bytes=0
    )
    matches = [
        (*row[:3], query_id)
        for row in result_df.collect()
        for query_id in row.query_ids
    ]
    assert sorted(matches) == sorted(expected)


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a b")]), ([(1, "a b"), (2, None)], [])]
)
def test_empty_input_reports_no_contamination(spark, tmp_path, documents, items):
    data_dir = write_tables(tmp_path, documents=documents, benchmark=items)
    actual = decontamination.benchmark_contamination(spark, data_dir).collect()
    assert [row.contaminated for row in actual] == [False] * len(documents)


def test_segment_without_words_retains_doc_ids(spark):
    documents_df = spark.createDataFrame(
        [(1, None), (2, "?!")], "doc_id long, text string"
    )
    index_df = decontamination.build_inverted_index(documents_df.coalesce(1))
    assert index_df.select("doc_ids", "n_words").collect() == [([1, 2], [0, 0])]
