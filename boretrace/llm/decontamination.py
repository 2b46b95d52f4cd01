"""Build a positional inverted index, run phrase queries, and detect benchmark contamination.

The index is a document-partitioned Parquet table, as in web search: a *segment* holds a few
megabytes of whole documents, with word positions numbered consecutively across them. It has one row
per ``term``, with the ``count`` and the delta-encoded positions (``gaps``). The row for the empty
term lists the segment's ``doc_ids`` and their ``n_words``. As a result no posting list grows with
the corpus, even for the most frequent word, and building the index needs no shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.llm.bounds import split_batches_by_bytes
from boretrace.llm.words import tokenize_words
from boretrace.sources.storage import ensure_checkpoint_dir, new_shared_dir

# Words are runs of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

DOCUMENT_LIST_TERM = ""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    index_dir = new_shared_dir(spark, "word-index")
    build_inverted_index(documents).write.parquet(index_dir)
    return find_contamination(
        spark.read.parquet(index_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def build_inverted_index(
    documents: DataFrame, segment_bytes: int = 6 << 20
) -> DataFrame:
    """Build posting lists from ``doc_id`` and ``text``. Write the result out before searching it.

    Null and empty texts are listed with no words. A text larger than ``segment_bytes`` gets its own
    segment. Duplicate rows are all indexed. Rows with a null id are dropped, and other columns are
    ignored.
    """

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in split_batches_by_bytes(batches, "text", segment_bytes):
            texts = segment["text"].to_pylist()
            normalized = [
                text.translate(WORD_TRANSLATION_TABLE).strip() or None for text in texts
            ]
            words = pc.ascii_split_whitespace(
                pa.array(normalized, pa.binary()).view(pa.string())
            )
            encoded = words.flatten().dictionary_encode()
            term_ids = encoded.indices.to_numpy()
            # Sorting (term, position) as one int64 is much faster than a stable sort by term.
            postings = np.column_stack(
                [np.arange(len(term_ids), dtype="<i4"), term_ids]
            )
            postings.view("<i8").sort(axis=0)
            counts = np.bincount(term_ids)
            term_offsets = np.r_[0, np.cumsum(counts)]
            gaps = np.diff(postings[:, 0], prepend=np.int32(0))
            gaps[term_offsets[:-1]] = postings[term_offsets[:-1], 0]

            num_rows = len(counts) + 1
            byte_offsets = pa.py_buffer(4 * np.r_[0, term_offsets].astype(np.int32))
            first_row_only = pa.array(
                np.zeros(num_rows, np.int32), mask=np.arange(num_rows) > 0
            )
            n_words = pc.list_value_length(words).fill_null(0)
            yield pa.record_batch(
                {
                    "segment": pa.repeat(segment["row"][0], num_rows),
                    "term": pa.concat_arrays(
                        [pa.array([DOCUMENT_LIST_TERM]), encoded.dictionary]
                    ),
                    "count": np.r_[0, counts].astype(np.int32),
                    "gaps": pa.Array.from_buffers(
                        pa.binary(), num_rows, [None, byte_offsets, pa.py_buffer(gaps)]
                    ),
                    **{
                        name: pa.ListArray.from_arrays([0, len(segment)], values).take(
                            first_row_only
                        )
                        for name, values in (
                            ("doc_ids", segment["doc_id"]),
                            ("n_words", n_words),
                        )
                    },
                }
            )

    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long"),
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        )
        .mapInArrow(
            index_segments,
            "segment long, term string, count int, gaps binary, "
            "doc_ids array<long>, n_words array<int>",
        )
    )


def find_phrases(
    index: DataFrame,
    queries: DataFrame,
    slop: int = 0,
    block_phrases: int = 200_000,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Find each ``query_id``'s ``words``, returning ``doc_id``, ``start``, ``end``, ``query_ids``.

    A match contains the words in order with at most ``slop`` intervening words in total, so the
    default finds exact phrases. Only the shortest match for each start is returned. Positions are
    zero-based word offsets within a document, and ``end`` is exclusive. Queries with identical
    words are deduplicated before searching, and empty queries match nothing.

    A phrase is routed only to the segments that contain its rarest term. Each task receives one
    segment's posting lists for the terms in one block of about ``block_phrases`` phrases. The terms
    are broadcast if they fit in ``broadcast_bytes``. Neither setting affects the result.
    """
    spark = index.sparkSession
    ensure_checkpoint_dir(spark)
    phrases = (
        queries.filter(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set("query_id").alias("query_ids"))
        .checkpoint()
    )
    num_blocks = max(1, math.ceil(phrases.count() / block_phrases))
    phrases = phrases.withColumn(
        "block", F.pmod(F.xxhash64("words"), F.lit(num_blocks))
    )
    terms = (
        phrases.select(
            "block",
            F.explode(F.array_append("words", DOCUMENT_LIST_TERM)).alias("term"),
        )
        .distinct()
        .checkpoint()
    )

    # A frequent term has a row in every segment, so salt shuffle joins to avoid skew.
    use_broadcast = (
        terms.agg(F.sum(F.octet_length("term") + 32)).first()[0] or 0
    ) <= broadcast_bytes
    num_salts = math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def join_with_salt(
        skewed_df: DataFrame, lookup_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        replicated_df = lookup_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        salted_df = skewed_df.withColumn(
            "salt", F.pmod(F.hash("segment"), F.lit(num_salts))
        )
        return salted_df.join(replicated_df, [*join_keys, "salt"]).drop("salt")

    postings = (
        index.join(F.broadcast(terms), "term")
        if use_broadcast
        else join_with_salt(index, terms, "term")
    )
    frequencies = postings.groupBy("block", "term").agg(
        F.sum("count").alias("frequency")
    )
    rarest_terms = (
        phrases.withColumn("term", F.explode("words"))
        .join(
            F.broadcast(frequencies) if use_broadcast else frequencies,
            ["block", "term"],
            "left",
        )
        .groupBy("block", "words")
        .agg(
            F.first("query_ids").alias("query_ids"),
            F.min(F.struct(F.coalesce("frequency", F.lit(0)), "term"))["term"].alias(
                "term"
            ),
        )
        .checkpoint()
    )
    term_segments = postings.select("block", "term", "segment")
    if use_broadcast:
        term_segments = term_segments.join(
            F.broadcast(rarest_terms.select("term").distinct()), "term"
        )
    probes = join_with_salt(term_segments, rarest_terms, "block", "term")

    def search_segment(phrase_table: pa.Table, posting_lists: pa.Table) -> pa.Table:
        return _search_segment(phrase_table, posting_lists, slop)

    ids_type = phrases.schema["query_ids"].dataType.simpleString()
    # Alias the keys to avoid ambiguous columns: both sides of the cogroup derive from the postings.
    segment_phrases = probes.select(
        F.col("segment").alias("in_segment"),
        F.col("block").alias("of_block"),
        "words",
        "query_ids",
    )
    return (
        segment_phrases.groupBy("in_segment", "of_block")
        .cogroup(postings.groupBy("segment", "block"))
        .applyInArrow(
            search_segment, f"doc_id long, start long, end long, query_ids {ids_type}"
        )
    )


def _search_segment(phrases: pa.Table, posting_lists: pa.Table, slop: int) -> pa.Table:
    """Match phrases against the posting lists of one segment."""
    row_by_term = {
        term: row for row, term in enumerate(posting_lists["term"].to_pylist())
    }
    doc_ids = posting_lists["doc_ids"][row_by_term[DOCUMENT_LIST_TERM]].values
    doc_offsets = np.r_[
        0,
        np.cumsum(
            posting_lists["n_words"][row_by_term[DOCUMENT_LIST_TERM]].values.to_numpy()
        ),
    ]
    counts = posting_lists["count"].to_pylist()
    position_cache = {}

    def decode_positions(term: str) -> np.ndarray:
        """Return the term's positions in ascending order, followed by an out-of-range sentinel."""
        if term not in position_cache:
            gaps = np.frombuffer(
                posting_lists["gaps"][row_by_term[term]].as_buffer(), "<i4"
            )
            position_cache[term] = np.cumsum(np.append(gaps, 1 << 40))
        return position_cache[term]

    matches = [np.empty((4, 0), np.int64)]
    for phrase_idx, words in enumerate(phrases["words"].to_pylist()):
        if not all(word in row_by_term for word in words):
            continue
        rarest_offset, *other_offsets = sorted(
            range(len(words)), key=lambda i: counts[row_by_term[words[i]]]
        )
        starts = decode_positions(words[rarest_offset])[:-1] - rarest_offset
        if slop and rarest_offset:
            starts = np.unique(starts[:, None] - np.arange(slop + 1))
        for offset in other_offsets:
            positions = decode_positions(words[offset])
            distances = (
                positions[positions.searchsorted(starts + offset)] - starts - offset
            )
            starts = starts[distances <= (slop if offset else 0)]
            if not len(starts):
                break
        else:
            last_positions = starts if slop else starts + len(words) - 1
            for word in words[1:] if slop else ():
                positions = decode_positions(word)
                last_positions = positions.take(
                    positions.searchsorted(last_positions + 1), mode="clip"
                )
            doc_indices = doc_offsets.searchsorted(starts, "right") - 1
            is_valid = (last_positions < doc_offsets[doc_indices + 1]) & (
                last_positions - starts < len(words) + slop
            )
            matches.append(
                np.array(
                    [
                        doc_indices,
                        starts,
                        last_positions + 1,
                        np.full(len(doc_indices), phrase_idx),
                    ]
                )[:, is_valid]
            )
    doc_indices, starts, ends, phrase_indices = np.hstack(matches)
    query_ids = phrases["query_ids"]
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
            "query_ids": query_ids.take(phrase_indices).cast(
                pa.list_(query_ids.type.value_type)
            ),
        }
    )


def find_contamination(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the leaked ``item_ids`` per indexed document.

    Each item's ``text`` is split into sliding windows of ``window_words`` words; a shorter item is
    a single window, and an item without words has none. ``n_hit`` counts the document's words
    covered by any window match. ``item_ids`` are deduplicated and sorted as strings; an item with a
    null id counts toward ``n_hit`` but is not listed. Documents that share an id are merged: their
    hits are unioned by position, and the maximum word count is reported. An empty index yields no
    rows, and an empty benchmark yields no hits.
    """
    words = F.col("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice(words, start, window_words))
    queries = benchmark.select(
        F.col("item_id").cast("string").alias("query_id"),
        tokenize_words(F.col("text")).alias("words"),
    ).select("query_id", F.explode(ngrams).alias("words"))

    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.col("end") - F.greatest("start", F.max("end").over(preceding_window))
    hits = (
        find_phrases(index, queries, slop)
        .withColumn("new_words", F.greatest(new_words, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("query_ids")))).alias(
                "item_ids"
            ),
        )
    )
    doc_lengths = (
        index.filter(F.col("term") == DOCUMENT_LIST_TERM)
        .select(F.inline(F.arrays_zip("doc_ids", "n_words")).alias("doc_id", "n_words"))
        .groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"))
    )
    return doc_lengths.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
