"""Test language identification and URL filtering on held-out rows and worked examples."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from boretrace.llm import filters
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


def test_language_detection_on_held_out_and_edge_case_texts(spark, data_root, tmp_path):
    source_rows = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["lang"] for row in source_rows}
    edge_cases = dict(
        enumerate([*EDGE_CASE_TEXTS, "12 + 7", "\u0301", "x" * 200_000], 10_000)
    )
    held_out_ids = {
        i for i in [*true_labels, *edge_cases] if zlib.crc32(str(i).encode()) % 3 == 1
    }
    # Mislabel the held-out rows so that any leakage into training shows up in the predictions.
    rows = [
        (
            row["doc_id"],
            row["text"],
            "false" if row["doc_id"] in held_out_ids else row["lang"],
        )
        for row in source_rows
    ]
    data_dir = write_tables(
        tmp_path, documents=[*rows, *edge_cases.items(), rows[0], (None, "the", "en")]
    )

    actual = filters.document_languages(spark, data_dir).collect()
    rows_by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows) + len(edge_cases) + 2
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert all(0 <= row.score <= 1 and row.lang_pred != "false" for row in actual)
    assert (
        np.mean(
            [
                rows_by_id[i].lang_pred == true_labels[i]
                for i in held_out_ids & set(true_labels)
            ]
        )
        > 0.98
    )
    for doc_id, text in edge_cases.items():
        assert (rows_by_id[doc_id].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )


def test_known_words_take_precedence_over_character_ngrams(spark):
    train_rows = [
        ("aa", "aaa aaaa aaaaa bbbb"),
        ("bb", "bbb bbbbb bbbbbb bbbbbbb"),
        (None, "bbbb"),
    ]
    model = filters.train_language_model(
        spark.createDataFrame(train_rows, ["lang", "text"])
    )
    texts_df = spark.createDataFrame(
        zip(["BBBB!", "bbbbbbbbbb", "xbx", "xax", "ωω ψ"]), ["text"]
    )
    actual = [
        row[0]
        for row in texts_df.select(
            filters.predict_language(texts_df.text, model)
        ).collect()
    ]
    assert [prediction.lang_pred for prediction in actual] == [
        "aa",
        "bb",
        "bb",
        "aa",
        "aa",
    ]
    assert (
        min(prediction.score for prediction in actual[:-1]) > 0.5
        and actual[-1].score == 0
    )


def test_language_model_retains_full_vocabulary_of_capped_sample(spark):
    words = [
        "".join(letters) for letters in islice(product("abcdefghij", repeat=5), 90_000)
    ]
    rows = [
        ("rare", " ".join(words[:45_000])),
        *(("common", word) for word in words[-500:] * 2),
    ]
    train_df = spark.createDataFrame(rows, ["lang", "text"])
    model = filters.train_language_model(train_df, max_texts=300)
    word_gains = model.gains.to_pandas().query("order == 0")
    assert model.languages == ["common", "rare"]
    assert word_gains["language"].value_counts().to_dict() == {0: 299, 1: 45_000}


def reference_detect_language(
    train_rows: list[tuple[str, str]], text: str
) -> tuple[str, float]:
    """Return the predicted language and score for lowercase text, using a dict-based model."""

    def extract_features(word: str, order: int) -> list[str]:
        ngrams = [
            f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
        ]
        return [ngram for ngram in ngrams if ngram != " "] if order else [word]

    languages = sorted({lang for lang, _ in train_rows})
    gains = {}
    for order in (0, 4, 3, 2, 1):
        counts_by_lang = {lang: Counter() for lang in languages}
        for lang, train_text in train_rows:
            counts_by_lang[lang].update(
                x for word in train_text.split() for x in extract_features(word, order)
            )
        unseen_prob = (
            min(
                min(counts.values()) / counts.total()
                for counts in counts_by_lang.values()
            )
            / 10
        )
        gains[order] = {
            x: np.log(
                [
                    max(counts[x] / counts.total() / unseen_prob, 1)
                    for counts in counts_by_lang.values()
                ]
            )
            for x in set().union(*counts_by_lang.values())
        }
    words, word_scores = text.split(), []
    for word in words:
        matches_by_order = (
            [lookup[x] for x in extract_features(word, n) if x in lookup]
            for n, lookup in gains.items()
        )
        word_scores += [
            np.mean(matches, axis=0) for matches in matches_by_order if matches
        ][:1]
    logits = sum(word_scores, np.zeros(len(languages))) / math.sqrt(len(words))
    return (
        languages[logits.argmax()],
        len(word_scores) / len(words) / np.exp(logits - logits.max()).sum(),
    )


def test_language_predictions_and_scores_match_reference(spark):
    rng = random.Random(7)
    rows = [(lang, generate_text(rng, 40, lang)) for lang in ("fr", "en", "de") * 2]
    texts = [
        generate_text(rng, size, lang)
        for lang in ("en", "de", "fr")
        for size in (1, 2, 9)
    ]
    texts += [f"{rows[0][1]} {rows[1][1]}", "zzé qq", "ωω", "ωω ing"]
    model = filters.train_language_model(spark.createDataFrame(rows, ["lang", "text"]))
    texts_df = spark.createDataFrame(zip(texts), ["text"])
    actual = [
        tuple(x)
        for (x,) in texts_df.select(
            filters.predict_language(texts_df.text, model)
        ).collect()
    ]
    assert actual == [
        pytest.approx(reference_detect_language(rows, text)) for text in texts
    ]


def test_longest_matching_url_rule_takes_precedence(spark, tmp_path):
    cases = [
        (
            "http://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("ftp://net/#top", "net", "/", "net/", "block"),
        (
            "x://example.com/de/://net/",
            "example.com",
            "/de/://net/",
            "example.com/de/",
            "block",
        ),
        ("http://É.example.org/fr/\n", "É.example.org", "/fr/\n", "org/fr/", "allow"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        (
            "http://example.com/" + "a" * 100_000,
            "example.com",
            "/" + "a" * 100_000,
            None,
        ),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    actual = filters.url_verdicts(
        spark, write_tables(tmp_path, pages=[*pages, pages[0]])
    ).collect()
    assert len(actual) == len(cases) + 1
    for row in actual:
        expected = cases[row.page_id][1:]
        assert row[1 : 1 + len(expected)] == expected
        assert row.verdict in ("allow", "block")


def test_url_model_generalizes_to_unseen_urls(spark):
    rng = random.Random(8)

    def generate_example(accepted: bool) -> tuple[str, bool]:
        host = generate_text(rng, 2, "en" if accepted else "de").replace(" ", "-")
        return f"https://{host}.example.com/{rng.randrange(999)}", accepted

    train_df, test_df = (
        spark.createDataFrame(
            [generate_example(i % 3 > 0) for i in range(size)], ["url", "accepted"]
        )
        for size in (900, 300)
    )
    model = filters.train_url_model(train_df)
    predictions = test_df.select(
        "accepted", filters.url_acceptance_probability(F.col("url"), model)
    ).collect()
    assert np.mean([(prob >= 0.5) == accepted for accepted, prob in predictions]) > 0.97
    assert np.mean([(prob - accepted) ** 2 for accepted, prob in predictions]) < 0.03


def reference_log_likelihood(train_urls: list[str], url: str) -> float:
    """Return the per-character log-likelihood under an order-4 Witten-Bell model of train_urls."""

    def extract_transitions(text: str) -> list[tuple[str, str]]:
        padded = f"{filters.URL_START * 4}{text}{filters.URL_END}"
        return [(padded[end - 4 : end], padded[end]) for end in range(4, len(padded))]

    transition_counts = defaultdict(Counter)
    log_likelihood = 0
    for (context, character), start in product(
        [x for text in train_urls for x in extract_transitions(text)], range(5)
    ):
        transition_counts[context[start:]][character] += 1
    for context, character in extract_transitions(url):
        prob = 1 / 256
        for counts in filter(
            None, (transition_counts[context[start:]] for start in range(4, -1, -1))
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(prob)
    return log_likelihood / (len(url) + 1)


def test_verdicts_for_urls_without_rules_match_calibrated_reference(spark, tmp_path):
    rng = random.Random(9)

    def generate_urls(pattern: str, langs: list[str]) -> list[str]:
        return [
            pattern.format(generate_text(rng, 3, lang).replace(" ", "-"))
            for lang in langs
        ]

    urls_by_label = generate_urls("x://{}.org/fr/", ["fr"] * 30), generate_urls(
        "x://{}.net/", ["de"] * 40
    )
    unmatched_urls = [*generate_urls("x://{}.com/", ["de", "fr", "en"] * 3), "", "ωω"]
    pages = enumerate([*unmatched_urls, *urls_by_label[0], *urls_by_label[1]])
    actual = sorted(
        filters.url_verdicts(spark, write_tables(tmp_path, pages=pages)).collect()
    )

    def is_held_out(url: str) -> bool:
        return (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 == 0
        )

    def compute_log_ratio(url: str) -> float:
        train_sets = ([x for x in urls if not is_held_out(x)] for urls in urls_by_label)
        return np.subtract(
            *[reference_log_likelihood(train_urls, url) for train_urls in train_sets]
        )

    # Fit Platt scaling on the held-out URLs using Newton's method.
    accepted, rejected = (
        [round(compute_log_ratio(x), 2) for x in urls if is_held_out(x)]
        for urls in urls_by_label
    )
    targets = [1 - 1 / (len(accepted) + 2)] * len(accepted)
    targets += [1 / (len(rejected) + 2)] * len(rejected)
    inputs, weights = np.array([(x, 1) for x in accepted + rejected]), np.zeros(2)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))

    probs = [
        1 / (1 + math.exp(-weights @ (compute_log_ratio(url), 1)))
        for url in unmatched_urls
    ]
    expected = [pytest.approx(("allow" if x >= 0.5 else "block", x)) for x in probs]
    assert [
        (row.verdict, row.acceptance) for row in actual[: len(unmatched_urls)]
    ] == expected
    assert min(probs) < 0.5 < max(probs)


def test_url_model_counts_every_url_in_training_split(spark):
    urls_df = spark.range(30_000).selectExpr(
        "concat('x://', id) AS url", "id % 3 = 0 AS accepted"
    )
    model = filters.train_url_model(urls_df)
    expected = dict(
        urls_df.where("pmod(xxhash64(url), 5) != 0")
        .groupBy("accepted")
        .count()
        .collect()
    )
    end_marker_counts = {
        True: model.accepted[filters.URL_END],
        False: model.rejected[filters.URL_END],
    }
    assert end_marker_counts == expected


def test_url_scores_are_unchanged_when_model_is_too_large_to_broadcast(spark, request):
    rng = random.Random(10)
    rows = [
        (f"x://{generate_text(rng, 2, x)}/\n😀", x == "fr") for x in ("fr", "de") * 40
    ]
    train_df = spark.createDataFrame(rows, ["url", "accepted"])
    urls = [
        None,
        "",
        "",
        "ωω\n😀",
        filters.URL_END,
        "a" * 5000,
        *(url for url, _ in rows[:9]),
    ]
    urls_df = spark.createDataFrame(enumerate(urls), "id long, url string")
    broadcast_model = filters.train_url_model(train_df)
    expected = dict(
        urls_df.select(
            "id", filters.url_acceptance_probability(urls_df.url, broadcast_model)
        ).collect()
    )

    request.getfixturevalue("salted_joins")
    distributed_model = filters.train_url_model(train_df)
    assert not distributed_model.accepted and not distributed_model.rejected
    actual = (
        filters.judge_urls(urls_df, distributed_model)
        .select("id", "acceptance")
        .collect()
    )
    assert len(actual) == len(urls) and dict(actual) == pytest.approx(
        expected, rel=1e-9
    )
    with pytest.raises(ValueError, match="judge_urls"):
        filters.url_acceptance_probability(urls_df.url, distributed_model)


def test_url_log_likelihood_ratio_matches_hand_computed_value(spark):
    end_marker = filters.URL_END
    model = filters.UrlModel(
        0, accepted={"a": 3, end_marker: 1}, rejected={end_marker: 2}
    )
    accepted_likelihood = (3 + 2 / 256) / 6 * (1 + 2 / 256) / 6
    rejected_likelihood = (0 + 1 / 256) / 3 * (2 + 1 / 256) / 3
    (ratio,) = (
        spark.range(1)
        .select(filters.url_log_likelihood_ratio(F.lit("a"), model))
        .first()
    )
    assert ratio == pytest.approx(
        math.log(accepted_likelihood / rejected_likelihood) / 2
    )


def test_empty_input_returns_no_predictions(spark, no_corpus):
    assert filters.document_languages(spark, no_corpus).collect() == []
    assert filters.url_verdicts(spark, no_corpus).collect() == []
