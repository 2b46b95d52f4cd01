"""Test repeated passage removal against a brute-force count of sliding windows."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boretrace.llm import repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


def reference_remove_repeats(
    texts: list, length: int, keep_first: bool = False
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results, seen = [], set()
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            window = content[i : i + length]
            if window in seen or (counts[window] > 1 and not keep_first):
                removal_mask[i : i + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def reference_repeated_word_counts(texts: list, length: int) -> list[int]:
    """Count the words in each text that are covered by a repeated word n-gram."""
    words_per_text = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    ngrams_per_text = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in words_per_text
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for j in range(length)
            }
        )
        for ngrams in ngrams_per_text
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 31]), max_size=6),
        max_size=40,
    )
)
def test_deep_shallow_sort_orders_strings_with_long_common_prefixes(parts):
    strings = [b"".join(string_parts) for string_parts in parts]
    order = repeats.deep_shallow_sort(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)


def test_removes_only_repeated_passages_of_at_least_400_bytes(spark, tmp_path):
    rng = random.Random(4)
    long_text = generate_text(rng, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_200:66_100],
        "ab" * 201,
        "xy" * 200,
    ]
    for size in (399, 400, 401, 900):
        passage = generate_text(rng, 300)[:size]
        texts += [
            f"{generate_text(rng, 80)}<{passage}>",
            f"[{passage}]{generate_text(rng, 80, 'fr')}",
        ]
    repeated_text = generate_text(rng, 90, "de")
    text_to_split = generate_text(rng, 200)[:600]
    texts += [
        f"{repeated_text}1{generate_text(rng, 200)}2{repeated_text}",
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
    ]
    rows = list(enumerate(texts))
    data_dir = write_tables(
        tmp_path, documents=[*rows, rows[-3], (None, text_to_split)]
    )

    word_counts = reference_repeated_word_counts(texts, 51)
    expected = [
        (
            i,
            len((texts[i] or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            *text_fields,
        )
        for i, (spans, remaining_bytes) in enumerate(
            reference_remove_repeats(texts, 400)
        )
        for text_fields in [
            (
                hashlib.sha256(remaining_bytes).hexdigest(),
                remaining_bytes.decode(errors="replace"),
                word_counts[i],
            )
        ]
    ]
    assert sorted(repeats.repeated_passages(spark, data_dir).collect()) == expected


def test_reports_repeated_passages_over_50_words_regardless_of_byte_length(
    spark, tmp_path
):
    short_words = [str(n) for n in range(51)]
    fifty_words = [f"w{n}" for n in range(50)]
    long_text = generate_text(random.Random(5), repeats.WINDOWS_PER_BATCH + 100)
    texts = [
        f"before {' '.join(short_words)} after",
        "\r\n\t".join(short_words),
        f"one {' '.join(fifty_words)} two",
        f"three {' '.join(fifty_words)} four",
        None,
        long_text,
        " ".join(long_text.split()[-140:-80]),
    ]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    actual = sorted(repeats.repeated_passages(spark, data_dir).collect())
    assert [row.n_repeated_words for row in actual] == [51, 51, 0, 0, 0, 60, 60]
    assert [row.text for row in actual[:4]] == texts[:4]


@pytest.mark.parametrize("length, bucket_rows", [(1, 1), (9, 2), (20, 2000)])
def test_repeated_word_counts_are_exact_for_any_bucket_size(spark, length, bucket_rows):
    rng = random.Random(length)

    def generate_noise() -> str:
        # The last two words have the same CRC-32.
        words = ["a", "aé", "a\u00a0a", "plumless", "buckeroo"]
        return " ".join(rng.choices(words, k=rng.randrange(30)))

    texts = [
        f"{generate_noise()} a line that\tnearly  every text shares {generate_noise()}"
        for _ in range(120)
    ]
    texts += [texts[0]] * 20 + [*EDGE_CASE_TEXTS, "ha " * 70]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    result_df = repeats.count_repeated_words(df, length, bucket_rows)
    expected = [
        (i, count)
        for i, count in enumerate(reference_repeated_word_counts(texts, length))
        if count
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    "length, bucket_rows, keep_first",
    [(1, 1, False), (14, 2, False), (48, 5, False), (15, 4, True)],
)
def test_skewed_buckets_are_split_without_missing_repeats(
    spark, length, bucket_rows, keep_first
):
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    texts = [
        f"{generate_noise()} a line that nearly every text shares {generate_noise()}"
        for _ in range(120)
    ]
    texts += [texts[0]] * 20 + ["Q"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    result_df = repeats.remove_repeats(
        df, length, bucket_rows=bucket_rows, keep_first=keep_first
    )
    actual = [
        (list(map(tuple, row.spans)), bytes(row.kept))
        for row in sorted(result_df.collect())
    ]
    assert actual == reference_remove_repeats(texts, length, keep_first)


def test_removal_respects_utf8_character_boundaries(spark):
    # The two accented letters share their first byte.
    rows = [(1, "<shared partéx"), (2, ">shared partèy")]
    df = spark.createDataFrame(rows, ["doc_id", "text"])
    actual = repeats.remove_repeats(
        df, 8, whole_characters=True, carry=-df.doc_id
    ).collect()
    assert [(row.carried, bytes(row.kept)) for row in sorted(actual)] == [
        (-1, b"<x"),
        (-2, b">y"),
    ]


def test_empty_table_produces_no_repeats(spark, no_corpus):
    assert repeats.repeated_passages(spark, no_corpus).collect() == []
