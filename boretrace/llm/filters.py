"""Language identification and URL filtering based on character n-gram statistics.

Both models are counts computed with Spark and are not pruned. The language model is trained on a
capped number of labelled texts, which bounds its size, so it is broadcast. The URL model is trained
on all labelled rows; it is broadcast when small enough, and otherwise joined as a table.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.llm.bounds import (
    split_batches_by_bytes,
    can_broadcast,
    skew_safe_lookup,
    stratified_sample,
)
from boretrace.sources.storage import ensure_checkpoint_dir

UNDETERMINED_LANGUAGE = "und"
TEXT_BYTES_AT_ONCE = 3 << 20
WHOLE_WORD_ORDER = 0
NGRAM_HASH_BASE = 0x9E3779B97F4A7C15

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
URL_START, URL_END = "\x02", "\x03"
UNSEEN_CHARACTER_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


class LanguageModel(NamedTuple):
    """Language labels and a table of ``gain`` by ``order``, ``feature`` and ``language`` index.

    Order 0 holds whole words and order n holds character n-grams. A gain is the log ratio of the
    feature's frequency in the language to the frequency assumed for an unseen feature.
    """

    languages: list[str]
    gains: pa.Table


class UrlModel(NamedTuple):
    """N-gram counts for accepted and rejected URLs, plus Platt scaling parameters.

    When the counts are too large to broadcast, the dictionaries are empty and ``table`` holds them
    in the columns ``feature``, ``accepted`` and ``rejected``.
    """

    order: int
    accepted: dict[str, int]
    rejected: dict[str, int]
    slope: float = 1.0
    intercept: float = 0.0
    table: DataFrame | None = None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a two-thirds split."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(documents.where(~is_held_out))
    return documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        predict_language(F.col("text"), model).alias("language"),
    ).select("doc_id", "held_out", "language.lang_pred", "language.score")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule verdicts."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labelled_pages = apply_url_rules(pages.select("page_id", "url"), rules)
    model = train_url_model(
        labelled_pages.select("url", (F.col("verdict") == "allow").alias("accepted"))
    )
    predicted_verdict = F.when(F.col("acceptance") >= 0.5, "allow").otherwise("block")
    return (
        judge_urls(labelled_pages, model)
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "acceptance")
    )


def train_language_model(
    documents: DataFrame, longest_ngram: int = 4, max_texts: int = 10_000
) -> LanguageModel:
    """Train a model from the word and character n-gram counts of each full ``text`` by ``lang``.

    Training uses up to ``max_texts`` distinct texts, chosen by ``stratified_sample``, and keeps all
    of their words and n-grams. Rows with a null label or no letters contribute nothing, duplicate
    rows are counted each time, and other columns are ignored. With no usable training data, the
    model has no languages.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for chunk in split_batches_by_bytes(
                    [lang_batch], "text", 2 * TEXT_BYTES_AT_ONCE
                ):
                    words, word_ids, _ = _split_words(chunk["text"])
                    counts = np.bincount(word_ids, minlength=len(words))
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(words)),
                            "feature": words,
                            "count": counts,
                        }
                    )

    word_counts = (
        stratified_sample(
            documents.select("lang", "text").dropna(), "lang", "text", max_texts
        )
        .mapInArrow(count_words, "lang string, feature string, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .checkpoint()
    )
    # Extract only the longest n-gram at each position in a word; the shorter ones are its prefixes.
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    maximal_ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?=(.{{1,{longest_ngram}}}))."), 1
    )
    ngram_counts = (
        word_counts.select("lang", F.explode(maximal_ngrams).alias("feature"), "count")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.length("feature"))))
        .groupBy("lang", "order", F.left("feature", "order").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .where(F.col("feature") != " ")
    )
    counts = ngram_counts.unionByName(
        word_counts.withColumn("order", F.lit(WHOLE_WORD_ORDER))
    ).toArrow()
    totals = counts.group_by(["lang", "order"]).aggregate([("count", "sum")])
    feature_stats = counts.join(totals, ["lang", "order"])

    languages = sorted(pc.unique(feature_stats["lang"]).to_pylist())
    frequencies = (
        feature_stats["count"].to_numpy() / feature_stats["count_sum"].to_numpy()
    )
    orders = feature_stats["order"].to_numpy()
    gains = np.zeros(len(feature_stats))
    for order in np.unique(orders):
        order_frequencies = frequencies[orders == order]
        gains[orders == order] = np.log(
            order_frequencies / (order_frequencies.min() / 10)
        )
    columns = {
        "order": feature_stats["order"],
        "feature": feature_stats["feature"],
        "language": pc.index_in(
            feature_stats["lang"], pa.array(languages, pa.string())
        ),
        "gain": gains,
    }
    return LanguageModel(languages, pa.table(columns).combine_chunks())


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the full text's language as a struct of ``lang_pred`` and a ``score`` from 0 to 1.

    A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word
    backs off to the mean over its longest n-grams seen in any language (Jauhiainen et al., "HeLI",
    2016). The language with the highest sum over all words is predicted; ties break alphabetically.
    The score is its softmax probability, with the square root of the word count as the temperature,
    times the fraction of words that matched any feature, so an unknown script scores 0.
    Null texts, texts without letters, and all texts under an empty model get ``und`` and 0.
    """
    languages = model.languages
    if not languages:
        return F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_tables = SparkSession.active().sparkContext.broadcast(
        _build_gain_tables(model.gains)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*languages, UNDETERMINED_LANGUAGE])
        for texts in batches:
            totals = []
            for chunk in split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", TEXT_BYTES_AT_ONCE
            ):
                words, word_ids, text_indices = _split_words(chunk["text"])
                word_gains = _lookup_word_gains(
                    words, broadcast_tables.value, len(languages)
                )
                word_stats = [
                    np.ones(len(words)),
                    word_gains.any(axis=1),
                    *word_gains.T,
                ]
                totals.append(
                    [
                        np.bincount(text_indices, x[word_ids], len(chunk))
                        for x in word_stats
                    ]
                )
            word_counts, known_word_counts, *gains = np.hstack(totals)
            logits = gains / np.sqrt(np.maximum(word_counts, 1))
            max_probs = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
            label_indices = np.where(
                word_counts > 0, logits.argmax(axis=0), len(languages)
            )
            scores = pa.array(
                max_probs * known_word_counts / np.maximum(word_counts, 1)
            )
            yield pa.StructArray.from_arrays(
                [labels.take(label_indices), scores], ["lang_pred", "score"]
            )

    return predict(F.coalesce(text, F.lit("")))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the lowercase vocabulary and each token's word id and text index.

    A word is a letter followed by any letters and marks. Texts are split on whitespace first, so
    the slow regex only runs on distinct chunks that contain non-letters.
    """
    split = pc.ascii_split_whitespace(texts)
    chunks = split.flatten().dictionary_encode()
    cleaned = pc.ascii_rtrim(pc.utf8_lower(chunks.dictionary), ".,")
    has_non_letters = pc.invert(pc.utf8_is_alpha(cleaned))
    normalized = pc.replace_substring_regex(
        cleaned.filter(has_non_letters), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    cleaned = pc.replace_with_mask(
        cleaned, has_non_letters, pc.ascii_trim_whitespace(normalized)
    )
    chunk_words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(cleaned, ""), None, cleaned)
    )
    words = chunk_words.flatten().dictionary_encode()
    word_ids = pa.ListArray.from_arrays(chunk_words.offsets, words.indices).take(
        chunks.indices
    )
    words_per_text = np.diff(word_ids.offsets.take(split.offsets).to_numpy())
    text_indices = np.repeat(np.arange(len(texts)), words_per_text)
    return words.dictionary, word_ids.flatten().to_numpy(), text_indices


def _hash_ngrams(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every character n-gram and the index of its source string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    string_indices = np.repeat(
        np.arange(len(strings), dtype=np.int32), pc.utf8_length(strings).to_numpy()
    )
    num_ngrams = max(0, len(code_points) - order + 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(order):
        hashes *= NGRAM_HASH_BASE
        hashes += code_points[offset : offset + num_ngrams]
    is_within_string = string_indices[:num_ngrams] == string_indices[order - 1 :]
    return hashes[is_within_string], string_indices[:num_ngrams][is_within_string]


def _build_gain_tables(
    gains: pa.Table,
) -> dict[int, tuple[pd.Index, pa.Array, pa.Array]]:
    """Build a (feature index, languages, gains) lookup table per order, in backoff order."""
    tables = {}
    for order in sorted(
        set(gains["order"].to_pylist()), key=lambda n: (n != WHOLE_WORD_ORDER, -n)
    ):
        order_gains = gains.filter(pc.equal(gains["order"], order))
        grouped = order_gains.group_by("feature").aggregate(
            [("language", "list"), ("gain", "list")]
        )
        features, languages, values = (
            grouped[name].combine_chunks()
            for name in ("feature", "language_list", "gain_list")
        )
        if order == WHOLE_WORD_ORDER:
            index = pd.Index(features.to_pylist(), dtype=object)
        else:
            index = pd.Index(_hash_ngrams(features, order)[0])
        tables[order] = (index, languages, values)
    return tables


def _lookup_word_gains(
    words: pa.Array, tables: dict, language_count: int
) -> np.ndarray:
    """Return a row of gains per word, from the first table containing it or any of its n-grams."""
    result = np.zeros((len(words), language_count), order="F")
    unmatched_indices = np.arange(len(words))
    for order, (index, languages, gains) in tables.items():
        lookup_words = words.take(unmatched_indices)
        if order == WHOLE_WORD_ORDER:
            keys = pd.Index(lookup_words.to_numpy(zero_copy_only=False), dtype=object)
            word_indices = np.arange(len(lookup_words))
        else:
            keys, word_indices = _hash_ngrams(
                pc.binary_join_element_wise("", lookup_words, "", " "), order
            )
        rows = index.get_indexer(keys)
        rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
        entries = languages.take(rows)
        entry_word_indices = np.repeat(word_indices, entries.value_lengths().to_numpy())
        flat_indices = (
            entry_word_indices * language_count + entries.flatten().to_numpy()
        )
        values = gains.take(rows).flatten().to_numpy()
        sums = np.bincount(flat_indices, values, len(lookup_words) * language_count)
        match_counts = np.bincount(word_indices, minlength=len(lookup_words))
        result[unmatched_indices] = (
            sums.reshape(-1, language_count) / np.maximum(match_counts, 1)[:, None]
        )
        unmatched_indices = unmatched_indices[match_counts == 0]
    return result


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and has A-Z lowercased. A URL that is null or lacks ``://``
    has an empty host and path. If no rule matches, ``rule`` and ``verdict`` are null; among equally
    long rules the first listed takes precedence. Existing columns with these names are replaced.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1), UPPER_CASE, UPPER_CASE.lower()
    )
    rule_name = verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.host + rule.path)):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_matches = host_matches & F.col("path").startswith(rule.path)
        rule_name = F.when(rule_matches, rule.host + rule.path).otherwise(rule_name)
        verdict = F.when(rule_matches, rule.verdict).otherwise(verdict)
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)}
    )
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def train_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Train one Markov model on the ``url``s that are ``accepted`` and one on the rest.

    Each character is predicted from up to ``order`` preceding characters, backing off when the
    context is unseen. A fifth of the URLs is held out to fit a logistic curve that maps the
    log-likelihood ratio to an acceptance probability. Every n-gram of the remaining URLs is
    counted, with no size limit.

    Rows with a null label are dropped, a null URL is treated as empty, duplicate rows are counted
    each time, and other columns are ignored. If either class is missing, every URL scores 0.5.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    examples = examples.select(
        F.coalesce("url", F.lit("")).alias("url"), "accepted"
    ).dropna()
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "url", 1 << 19):
            counts = defaultdict(Counter)
            for url, accepted in zip(
                chunk["url"].to_pylist(), chunk["accepted"].to_pylist()
            ):
                counts[accepted].update(_url_ngrams(url, order))
            for accepted, ngram_counts in counts.items():
                yield pa.record_batch(
                    [
                        [accepted] * len(ngram_counts),
                        list(ngram_counts),
                        list(ngram_counts.values()),
                    ],
                    names=["accepted", "feature", "count"],
                )

    is_accepted = F.col("accepted")
    count = F.col("count")
    counts = (
        examples.where(~is_held_out)
        .mapInArrow(count_ngrams, "accepted boolean, feature string, count long")
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order + 1))))
        .groupBy(F.right("feature", "length").alias("feature"))
        .agg(
            F.sum(F.when(is_accepted, count).otherwise(0)).alias("accepted"),
            F.sum(F.when(is_accepted, 0).otherwise(count)).alias("rejected"),
        )
        .checkpoint()
    )
    if not all(counts.agg(F.max("accepted"), F.max("rejected")).first()):
        return UrlModel(order, {}, {})
    if can_broadcast(counts):
        features, *class_counts = counts.toArrow().to_pydict().values()
        model = UrlModel(
            order,
            *({x: n for x, n in zip(features, values) if n} for values in class_counts),
        )
    else:
        model = UrlModel(order, {}, {}, table=counts)

    # Ratios are means of bounded logarithms, so rounding leaves a few thousand distinct values.
    histogram = (
        _with_log_likelihood_ratios(examples.where(is_held_out), model, "ratio")
        .select(F.round("ratio", 2).alias("ratio"), "accepted")
        .groupBy("ratio")
        .agg(
            F.count_if(F.col("accepted")).alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        .toArrow()
        .sort_by("ratio")
    )
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in histogram.columns)
    )
    return model._replace(slope=slope, intercept=intercept)


def judge_urls(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add or replace ``acceptance``, each ``url``'s acceptance probability, for any model size."""
    with_ratios = _with_log_likelihood_ratios(df, model, "acceptance")
    return with_ratios.withColumn(
        "acceptance", _calibrate_ratio(F.col("acceptance"), model)
    )


def url_log_likelihood_ratio(url: Column, model: UrlModel) -> Column:
    """Return the per-character log-likelihood ratio of the accepted model to the rejected one."""
    if model.table is not None:
        raise ValueError("this model is too large to broadcast; use judge_urls")
    order = model.order
    broadcast_counts = SparkSession.active().sparkContext.broadcast(
        [
            (counts, _context_totals(counts))
            for counts in (model.accepted, model.rejected)
        ]
    )

    @F.arrow_udf("double")
    def compute_ratios(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        accepted, rejected = broadcast_counts.value

        @lru_cache(maxsize=1 << 18)
        def log_ratio(ngram: str) -> float:
            return math.log(
                _witten_bell_probability(ngram, *accepted)
                / _witten_bell_probability(ngram, *rejected)
            )

        for urls in batches:
            means = [
                sum(map(log_ratio, _url_ngrams(url_text, order))) / (len(url_text) + 1)
                for url_text in urls.to_pylist()
            ]
            yield pa.array(means, pa.float64())

    return compute_ratios(F.coalesce(url, F.lit("")))


def url_acceptance_probability(url: Column, model: UrlModel) -> Column:
    """Return the calibrated probability that a URL is accepted. A null URL is treated as empty.

    The model must be small enough to broadcast. Use ``judge_urls`` for a model of any size.
    """
    return _calibrate_ratio(url_log_likelihood_ratio(url, model), model)


def _calibrate_ratio(ratio: Column, model: UrlModel) -> Column:
    """Convert a log-likelihood ratio to an acceptance probability."""
    return 1 / (1 + F.exp(-(model.slope * ratio + model.intercept)))


def _with_log_likelihood_ratios(
    df: DataFrame, model: UrlModel, output_col: str
) -> DataFrame:
    """Add each ``url``'s log-likelihood ratio as ``output_col``, via joins for a table model."""
    if model.table is None:
        return df.withColumn(output_col, url_log_likelihood_ratio(F.col("url"), model))
    with_row_ids = (
        df.drop(output_col)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    padded = F.concat_ws("", F.lit(URL_START * model.order), "url", F.lit(URL_END))
    ngram_array = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{model.order + 1}}}))."), 1
    )
    ngrams = with_row_ids.select("_row", F.explode(ngram_array).alias("feature"))
    log_ratios = _compute_ngram_log_ratios(
        ngrams.select("feature").distinct().checkpoint(), model
    )
    # Sum as decimals so that the result does not depend on row order.
    total = F.sum(F.col("difference").cast("decimal(22,18)")).cast("double")
    url_ratios = (
        skew_safe_lookup(ngrams, log_ratios.checkpoint(), "feature", spread_by="_row")
        .groupBy("_row")
        .agg((total / F.count("*")).alias(output_col))
    )
    return with_row_ids.join(url_ratios, "_row").drop("_row")


def _compute_ngram_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute each distinct ``feature``'s log ratio of Witten-Bell probabilities as ``difference``.

    The probabilities for each n-gram length build on those for the previous length. This limits
    skew: no join key has more rows than there are distinct characters.
    """
    labels = ("accepted", "rejected")
    feature = F.col("feature")
    context = F.left(feature, F.length(feature) - 1).alias("context")
    context_totals = (
        model.table.groupBy(context)
        .agg(
            *[F.sum(label).alias(f"{label}_seen") for label in labels],
            *[F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in labels],
        )
        .checkpoint()
    )

    def smoothed_probability(label: str) -> Column:
        backoff_prob, total, num_distinct = (
            F.col(f"{label}_{suffix}") for suffix in ("chance", "seen", "kinds")
        )
        interpolated = F.try_divide(
            F.coalesce(label, F.lit(0)) + num_distinct * backoff_prob,
            total + num_distinct,
        )
        return F.coalesce(interpolated, backoff_prob).alias(f"{label}_chance")

    base_probs = [
        F.lit(UNSEEN_CHARACTER_PROBABILITY).alias(f"{label}_chance") for label in labels
    ]
    probs = ngrams.sparkSession.range(1).select(F.lit("").alias("feature"), *base_probs)
    for length in range(1, model.order + 2):
        probs = (
            ngrams.select(F.right(feature, F.lit(length)).alias("feature"))
            .distinct()
            .join(model.table.where(F.length(feature) == length), "feature", "left")
            .select("*", context, F.right(feature, F.lit(length - 1)).alias("shorter"))
            .join(
                context_totals.where(F.length("context") == length - 1),
                "context",
                "left",
            )
            .join(probs.withColumnRenamed("feature", "shorter"), "shorter", "left")
            .select("feature", *map(smoothed_probability, labels))
        )
    log_ratio = F.log(F.col("accepted_chance") / F.col("rejected_chance"))
    return probs.select("feature", log_ratio.alias("difference"))


def _url_ngrams(url: str, order: int) -> Iterator[str]:
    """Yield each URL character, and the end marker, with its ``order`` preceding characters."""
    padded = URL_START * order + url + URL_END
    return (padded[start : start + order + 1] for start in range(len(url) + 1))


def _context_totals(counts: dict[str, int]) -> dict[str, tuple[int, int]]:
    """Return the total and distinct counts of the characters that follow each context."""
    totals = {}
    for ngram, count in counts.items():
        total, num_distinct = totals.get(ngram[:-1], (0, 0))
        totals[ngram[:-1]] = (total + count, num_distinct + 1)
    return totals


def _witten_bell_probability(
    ngram: str, counts: dict[str, int], totals: dict[str, tuple[int, int]]
) -> float:
    """Return the Witten-Bell smoothed probability of the last character given its context."""
    prob = UNSEEN_CHARACTER_PROBABILITY
    for start in reversed(range(len(ngram))):
        if ngram[start:-1] not in totals:
            break
        total, num_distinct = totals[ngram[start:-1]]
        prob = (counts.get(ngram[start:], 0) + num_distinct * prob) / (
            total + num_distinct
        )
    return prob


def _fit_platt_scaling(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, or return (1, 0) if either class is missing."""
    if not (accepted.sum() and rejected.sum()):
        return 1.0, 0.0
    # Smoothing the targets away from 0 and 1 keeps the fit finite when the classes are separable.
    targets = accepted * (1 - 1 / (accepted.sum() + 2)) + rejected / (
        rejected.sum() + 2
    )
    counts = accepted + rejected
    inputs = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(weights: np.ndarray) -> float:
        return (
            counts * np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights)
        ).sum()

    weights = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (inputs.T * counts * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - counts * probs))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
