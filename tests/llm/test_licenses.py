"""Test license detection against brute-force phrase search and pure-Python edit distances."""

import random
import re

import pytest

from boretrace.llm import licenses
from boretrace.llm.licenses import (
    BASE_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_tokenize,
    generate_text,
    write_tables,
)


def places(
    words: list[str], templates: tuple[LicenseTemplate, ...]
) -> list[tuple[int, str]]:
    phrases = [
        (reference_tokenize(template.text), template.label) for template in templates
    ]
    return [
        (start, label)
        for phrase, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def min_substring_distance(words: list[str], template_words: list[str]) -> int:
    """Return the minimum edit distance between the template and any contiguous span of words."""
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_finds_all_phrase_occurrences(spark, tmp_path):
    rng = random.Random(21)
    vocabulary = "cc CC by BY nc all Rights reserved general public License lesser the mit É x".split()
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "CC BY",
        "cc by cc by",
        "cc by",
        "ALL RİGHTS RESERVED",
    ]
    texts += [
        "all rights\nreserved.",
        "All-rights_reserved",
        "general public",
        "ccby cc bye",
    ]
    texts += [f"{generate_text(rng, 30_000)} (CC-BY-SA) {'cc by ' * 2000}"]
    texts += [" ".join(rng.choices(vocabulary, k=600)) for _ in range(60)]
    rows = [*enumerate(texts), (3, "the MIT license"), (None, "cc by")]
    data_dir = write_tables(tmp_path, documents=[*rows, rows[12]])

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = reference_tokenize(text)
        base_matches = places(words, BASE_PHRASES)
        all_matches = places(words, BASE_PHRASES + LICENSE_NAMES)
        starts = [start for start, _ in base_matches]
        span = min(starts, default=None), max(starts, default=None)
        labels = [
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        ]
        return (
            doc_id,
            len(words),
            len(base_matches),
            *span,
            *labels,
            float(bool(all_matches)),
        )

    actual = licenses.license_labels(spark, data_dir).collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == {build_expected_row(*row) for row in rows}


def test_finds_edited_notices_with_correct_edit_distance(spark):
    rng = random.Random(22)
    texts = []
    expected_spans = []
    for notice_index in list(range(len(LICENSE_NOTICES))) * 12:
        # Deliberately corrupt each notice with word substitutions, insertions and deletions.
        words = reference_tokenize(LICENSE_NOTICES[notice_index].text)
        for _ in range(rng.randint(0, len(words) // 5)):
            position = rng.randrange(3, len(words) - 3)
            words[position : position + 1] = rng.choice(
                [["zzz"], ["zzz", words[position]], []]
            )
        offset = rng.randrange(40)
        texts.append(
            f"{generate_text(rng, offset, 'de')} {' '.join(words * 2)} {'ende ' * 9}"
        )
        expected_spans.append(
            [(offset + n * len(words), offset + (n + 1) * len(words)) for n in (0, 1)]
        )
    truncated_notices = [
        " ".join(reference_tokenize(notice.text)[:15]) for notice in LICENSE_NOTICES
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts + truncated_notices)), "doc_id long, text string"
    )

    actual = sorted(licenses.find_licenses(documents_df, LICENSE_NOTICES).collect())
    spans = [[(match.start, match.end) for match in row.matches] for row in actual]
    assert spans == expected_spans + [[]] * len(truncated_notices)
    for row in actual:
        for match in row.matches:
            notice = LICENSE_NOTICES[row.doc_id % len(LICENSE_NOTICES)]
            template_words = reference_tokenize(notice.text)
            distance = edit_distance(
                reference_tokenize(texts[row.doc_id])[match.start : match.end],
                template_words,
            )
            assert match.label == notice.label
            assert match.similarity == pytest.approx(1 - distance / len(template_words))


def test_fuzzy_search_matches_exhaustive_alignment(spark):
    templates = [
        *LICENSE_NOTICES,
        LicenseTemplate("short", "free for any private use", tolerance=0.2),
    ]
    rng, cases = random.Random(23), []
    for template in templates * 40:
        # Deliberately corrupt random positions or every third word. The latter leaves no
        # matching n-gram between edits to vote for a candidate.
        words = reference_tokenize(template.text)
        num_edits = rng.randint(1, len(words) // 5 + 2)
        start = rng.choice([0, 2, len(words) // 3, max(0, len(words) - 3 * num_edits)])
        strided_positions = range(start, len(words), 3)[:num_edits]
        edit_positions = rng.choice(
            [strided_positions, rng.sample(range(len(words)), num_edits)]
        )
        for position in sorted(edit_positions, reverse=True):
            words[position : position + 1] = rng.choice(
                [["zzz"], ["zzz", words[position]], []]
            )
        padding = [["ende"] * rng.choice([0, 1, 50]) for _ in range(2)]
        cases.append((template, padding[0] + words + padding[1]))
    rows = [
        (doc_id, " ".join(words), "clash") for doc_id, (_, words) in enumerate(cases)
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, words string")

    actual = sorted(licenses.find_licenses(documents_df, templates).collect())
    outcomes = set()
    for row, (template, words) in zip(actual, cases, strict=True):
        template_words = reference_tokenize(template.text)
        distance = min_substring_distance(words, template_words)
        outcomes.add(within_tolerance := distance <= len(template_words) // 5)
        assert [match.label for match in row.matches] == [
            template.label
        ] * within_tolerance, words
        for match in row.matches:
            assert (
                edit_distance(words[match.start : match.end], template_words)
                == distance
            ), words
            assert match.similarity == pytest.approx(1 - distance / len(template_words))
    assert outcomes == {True, False}


def test_rejects_candidates_exceeding_edit_tolerance(spark):
    template = LicenseTemplate(
        "letters", "a b c d e f g h i j k l m n o p q r s t", tolerance=0.2
    )
    text = "a b c d e f g h 1 2 3 4 5 n o p q r s t"
    documents_df = spark.createDataFrame(
        [(1, text), (2, text.replace("5", "m"))], ["doc_id", "text"]
    )
    actual = sorted(licenses.find_licenses(documents_df, [template]).collect())
    assert [row.matches for row in actual] == [[], [(0, 20, 0, "letters", 0.8)]]


def test_query_plan_has_single_file_scan_and_no_python_operators(
    spark, no_corpus, capsys
):
    labels_df = licenses.license_labels(spark, no_corpus)
    labels_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
    assert labels_df.collect() == []


@pytest.mark.parametrize(
    "templates", [[], [LicenseTemplate("x", "?!")], [LicenseTemplate("x", "a", 1.0)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        licenses.find_licenses(spark.range(0), templates)
