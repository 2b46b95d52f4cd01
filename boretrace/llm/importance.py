"""Sample documents that resemble a target corpus by importance resampling on hashed word n-grams.

This follows Xie et al., "Data selection for language models via importance resampling", 2023.
Web text has many duplicate lines, so texts are split on newlines and each distinct line is
tokenized and hashed only once. Its counts are multiplied by its occurrences, and n-grams that span
a newline are built from the first and last few words of each line.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.llm.bounds import skew_safe_lookup, salted_join
from boretrace.llm.words import tokenize_words
from boretrace.operators.skew import with_window_columns
from boretrace.sources.storage import ensure_checkpoint_dir, new_shared_dir

# Logarithms are stored as integer thousandths so that sums do not depend on row order.
WEIGHT_SCALE = 1000
# Capped because one value per bucket is collected to the driver and broadcast.
MAX_BUCKETS = 1 << 20


class _NgramFeatures(NamedTuple):
    """Hashed n-gram features for a DataFrame of texts."""

    # One row per line of each text: ``doc_id`` and ``line_key``.
    places: DataFrame
    # One row per distinct line: ``line_key``, ``occurrences``, ``n_words`` and feature ``buckets``.
    lines: DataFrame
    # One row per n-gram that spans a newline: ``doc_id``, ``bucket`` and ``occurrences``.
    crossings: DataFrame


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and draw a 10% weighted sample."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    weights = compute_importance_weights(
        documents, benchmark, longest_ngram=1, buckets=10_000
    )
    ranked = sample_by_weight(weights, percent=10, least_words=20, seed=2024)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def compute_importance_weights(
    documents: DataFrame,
    target: DataFrame,
    longest_ngram: int = 2,
    buckets: int = 10_000,
) -> DataFrame:
    """Compute ``n_words``, ``n_features`` and ``weight`` from each ``doc_id``'s full ``text``.

    Features are all n-grams of up to ``longest_ngram`` words, hashed by CRC-32 into ``buckets``. A
    bucket's gain is the log ratio of its relative frequency in the ``target`` texts to that in the
    documents, both with add-one smoothing. The weight is the mean gain of a document's features, or
    0 if it has none. Gains and weights are floored to integer thousandths.

    Null and empty texts have no words. Rows that share an id are treated as one document, so
    duplicate rows are counted each time; n-grams never span rows. Rows with a null id are dropped,
    and other columns are ignored. Empty input yields no rows, and an empty target is treated as a
    uniform distribution over the buckets.
    """
    if longest_ngram < 1 or not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(
            f"longest_ngram must be positive, and buckets from 1 to {MAX_BUCKETS}"
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    doc_features = _featurize(
        texts.filter(F.col("doc_id").isNotNull()), longest_ngram, buckets
    )
    target_features = _featurize(
        target.select(F.lit(0).alias("doc_id"), "text"), longest_ngram, buckets
    )

    doc_counts, target_counts = (
        _bucket_counts(features, buckets) + 1.0
        for features in (doc_features, target_features)
    )
    ratios = target_counts * doc_counts.sum() / (doc_counts * target_counts.sum())
    gain_columns = {
        "bucket": np.arange(buckets, dtype=np.int32),
        "gain": np.floor(WEIGHT_SCALE * np.log(ratios)).astype(np.int64),
    }
    gains = F.broadcast(documents.sparkSession.createDataFrame(pa.table(gain_columns)))

    line_sums = (
        doc_features.lines.select(
            "line_key", "n_words", F.explode("buckets").alias("bucket")
        )
        .join(gains, "bucket")
        .groupBy("line_key", "n_words")
        .agg(F.count("*").alias("n_features"), F.sum("gain").alias("gain"))
        .checkpoint()
    )
    occurrences = F.col("occurrences")
    cross_line_sums = doc_features.crossings.join(gains, "bucket").select(
        "doc_id",
        occurrences.alias("n_features"),
        (occurrences * F.col("gain")).alias("gain"),
    )
    gain = F.col("gain")
    divisor = F.greatest("n_features", F.lit(1))
    floored_mean = F.call_function("div", gain - F.pmod(gain, divisor), divisor)
    return (
        skew_safe_lookup(doc_features.places, line_sums, "line_key", spread_by="doc_id")
        .unionByName(cross_line_sums, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in ("n_words", "n_features", "gain")])
        .fillna(0)
        .select("doc_id", "n_words", "n_features", floored_mean.alias("weight"))
    )


def sample_by_weight(
    weights: DataFrame, percent: float, least_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add ``score`` and ``rank`` to the output of ``compute_importance_weights``.

    The score is the weight plus Gumbel noise derived from a hash of the seed and the id, so taking
    the top scores samples without replacement, in proportion to the exponentiated weights. Of the
    documents with at least ``least_words`` words, ``percent`` percent are sampled, rounded down;
    all other documents have a null rank. Ties go to the smaller id. Other columns are passed
    through, and existing ``score`` and ``rank`` columns are replaced.
    """
    ensure_checkpoint_dir(weights.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    score = F.col("weight") + F.floor(-WEIGHT_SCALE * F.log(-F.log(uniform)))
    scored = weights.drop("score", "rank").select(
        "doc_id",
        F.struct("*").alias("given"),
        (-score).alias("shortfall"),
        (F.col("n_words") >= least_words).alias("is_eligible"),
    )
    ranked = with_window_columns(
        scored.checkpoint(),
        partition_by=["is_eligible"],
        order_by=["shortfall", "doc_id"],
        split=F.lit(True),
        running_sum={"place": F.lit(1)},
        overall={"rivals": F.count("*")},
    )
    is_sampled = F.col("is_eligible") & (
        100 * F.col("place") <= percent * F.col("rivals")
    )
    rank = F.when(is_sampled, F.col("place"))
    return ranked.select(
        "given.*", (-F.col("shortfall")).alias("score"), rank.alias("rank")
    )


def _featurize(texts: DataFrame, longest_ngram: int, buckets: int) -> _NgramFeatures:
    """Split each ``doc_id``'s ``text`` into lines and hash each distinct line's n-grams once."""
    spark = texts.sparkSession
    words = F.col("words")
    context_size = longest_ngram - 1
    text = F.coalesce("text", F.lit(""))
    doc_lines = texts.select(
        "doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line")
    )
    line_key = F.unhex(F.substring(F.sha2("line", 256), 1, 32)).alias("line_key")

    def hash_to_bucket(feature: Column) -> Column:
        return (F.crc32(feature.cast("binary")) % buckets).cast("int")

    def build_ngrams(size: int) -> Column:
        def ngram_at(word: Column, position: Column) -> Column:
            return F.concat_ws(
                " ",
                word,
                *[F.get(words, position + offset) for offset in range(1, size)],
            )

        start_words = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
        return F.transform(start_words, ngram_at)

    features = F.concat(
        words, *[build_ngrams(size) for size in range(2, longest_ngram + 1)]
    )
    lines = (
        doc_lines.groupBy("line")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("words", tokenize_words(F.col("line")))
        .select(
            line_key,
            "occurrences",
            F.size(words).alias("n_words"),
            F.transform(features, hash_to_bucket).alias("buckets"),
            F.slice(words, 1, context_size).alias("head"),
            F.slice(
                words,
                F.greatest(F.size(words) - context_size + 1, F.lit(1)),
                context_size,
            ).alias("tail"),
        )
    )
    features_dir = new_shared_dir(spark, "line-features")
    lines.write.parquet(features_dir)
    lines = spark.read.schema(lines.schema).parquet(features_dir)

    # Wrap the hash in a generator (inline) so Spark evaluates it once per text, not once per line.
    row = F.struct(
        "doc_id", F.xxhash64("doc_id", text).alias("version"), text.alias("text")
    )
    line_positions = (
        texts.select(F.inline(F.array(row)))
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .groupBy("doc_id", "version", "line_no", line_key)
        .agg(F.count("*").alias("occurrences"))
    )
    boundary_words = lines.filter(F.col("n_words") > 0).select(
        "line_key", "head", "tail"
    )
    cross_line_ngrams = _ngrams_across_lines(
        line_positions, boundary_words, longest_ngram
    ).select("doc_id", hash_to_bucket(F.col("feature")).alias("bucket"), "occurrences")
    return _NgramFeatures(
        doc_lines.select("doc_id", line_key), lines, cross_line_ngrams
    )


def _ngrams_across_lines(
    line_positions: DataFrame, boundary_words: DataFrame, longest_ngram: int
) -> DataFrame:
    """Return ``doc_id``, ``feature`` and ``occurrences`` for the n-grams that span a newline.

    Each n-gram is built at the line where it ends, from that line's ``head`` and the preceding
    words. When lines are short, those words come from the ``tail`` of several lines.
    """
    if longest_ngram == 1:
        return line_positions.select(
            "doc_id", F.lit("").alias("feature"), "occurrences"
        ).limit(0)
    preceding_window = (
        Window.partitionBy("doc_id", "version")
        .orderBy("line_no")
        .rowsBetween(1 - longest_ngram, -1)
    )
    preceding_words = F.col("before")
    head = F.col("head")
    features = [
        F.when(
            (F.size(preceding_words) >= n_left) & (F.size(head) >= n_right),
            F.concat_ws(
                " ",
                F.slice(preceding_words, -n_left, n_left),
                F.slice(head, 1, n_right),
            ),
        )
        for n_left in range(1, longest_ngram)
        for n_right in range(1, longest_ngram - n_left + 1)
    ]
    return (
        salted_join(line_positions, boundary_words, "line_key", spread_by="version")
        .filter(head.isNotNull())
        .withColumn("before", F.flatten(F.collect_list("tail").over(preceding_window)))
        .select("doc_id", F.explode(F.array(*features)).alias("feature"), "occurrences")
        .filter(F.col("feature").isNotNull())
        .checkpoint()
    )


def _bucket_counts(features: _NgramFeatures, buckets: int) -> np.ndarray:
    """Count the feature occurrences in each bucket across all texts."""
    bucket_totals = (
        features.lines.select(F.explode("buckets").alias("bucket"), "occurrences")
        .unionByName(features.crossings.drop("doc_id"))
        .groupBy("bucket")
        .agg(F.sum("occurrences").alias("count"))
        .toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["count"].to_numpy()
    return counts
