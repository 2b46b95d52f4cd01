"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve their input columns, whatever their names, and empty input gives empty output. The
second stage drops rows with a null ``doc_id`` and keeps a single row per ``doc_id``.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.llm import batching, decontamination, filters, near_duplicates, repeats
from boretrace.sources.storage import new_shared_dir

# Texts in a script that no trained language uses score below this; a single shared word passes.
MIN_LANGUAGE_SCORE = 0.2
# Low enough to match any passage of more than 50 words at five bytes per word, spaces included.
MIN_REPEAT_BYTES = 250
# A document that had passages removed is dropped if fewer words than this remain.
MIN_REMAINING_WORDS = 20
SEQUENCE_TOKENS = 4096


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents, and drop texts it cannot classify.

    These are null texts, texts without letters and texts in an unknown script. If no document is
    labelled, only the first two kinds are dropped. Duplicate rows get the same result.
    """
    model = filters.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        filters.predict_language(F.col("text"), model)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null texts and texts without words are treated as duplicates of each other.
    """
    clusters = near_duplicates.cluster_by_simhash(docs, shingle_words=3, max_distance=2)
    representatives = clusters.filter(F.col("doc_id") == F.col("component_id"))
    doc_id_window = Window.partitionBy("doc_id").orderBy(F.desc("given.text"))
    return (
        docs.join(representatives, "doc_id", "left_semi")
        .select("doc_id", F.struct(_columns(docs)).alias("given"))
        .withColumn("copy", F.row_number().over(doc_id_window))
        .filter(F.col("copy") == 1)
        .select("given.*")
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated passage, and drop documents left too short.

    Null and empty texts are unchanged, and a single row is kept per id. The ``n_chars`` column is
    updated if present.
    """
    passthrough = F.struct(_columns(docs)).withField("text", F.left("text", F.lit(0)))
    cleaned = repeats.remove_repeats(
        docs,
        MIN_REPEAT_BYTES,
        whole_characters=True,
        carry=passthrough,
        keep_first=True,
    )
    # The passthrough text is empty, or null if the input was null, so concat preserves nulls.
    text = F.concat("carried.text", F.col("kept").cast("string"))
    is_unchanged = F.size("spans") == 0
    row = F.col("carried").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_unchanged, row["n_chars"]).otherwise(F.length(text))
        )
    should_keep = is_unchanged | (
        F.regexp_count(text, F.lit(r"\S+")) >= MIN_REMAINING_WORDS
    )
    return cleaned.filter(should_keep).select(row.alias("row")).select("row.*")


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that shares ten consecutive words with a benchmark item.

    Rows with a null text or id are kept. Rows that share an id are kept or dropped together.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    index_dir = new_shared_dir(spark, "word-index")
    decontamination.build_inverted_index(docs).write.parquet(index_dir)
    contamination = decontamination.find_contamination(
        spark.read.parquet(index_dir), benchmark, window_words=10
    )
    return docs.join(
        contamination.filter(F.col("n_hit") > 0), "doc_id", "left_anti"
    ).select(_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the training sequences.

    A null text yields only the end token, duplicate rows are each packed, and other columns are
    ignored.
    """
    chunks = batching.tokenize_and_chunk(docs, capacity=SEQUENCE_TOKENS, end_id=1)
    return batching.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


def _columns(docs: DataFrame) -> list[Column]:
    """Return the columns in order, quoted so that dots are not parsed as nested field access."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each stage's output, and return the final result."""
    output_dir = output_dir or new_shared_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.tables, arguments.output)
