"""Exact substring deduplication of a corpus using sparse suffix arrays.

A *window* is a substring of ``length`` bytes at some position in a document. Sorting the suffixes
at every position would shuffle the corpus hundreds of times. Instead, each window selects an
*anchor* (its minimizer): the position within it where a short substring has the lowest hash. Equal
windows select the same anchor at the same *lead* (offset from the window start), and adjacent
windows usually share an anchor, so only the suffixes at anchors are sorted. Two windows are equal
if and only if they match for ``lead`` bytes before their anchors and for the remaining bytes from
the anchors on. This is checked with the longest common prefix (LCP) arrays of two suffix arrays,
one forward and one backward. Hashes only partition the suffixes; matches are verified on the bytes.

The same algorithm handles windows of ``length`` words, with positions, leads and lengths in words.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boretrace.llm.bounds import split_batches_by_bytes, skew_safe_lookup
from boretrace.sources.storage import new_shared_dir

HASH_BASE = 0x9E3779B97F4A7C15
WINDOWS_PER_BATCH = 1 << 16
SUFFIXES_PER_BATCH = 10_000

# Multikey quicksort compares KEY_BYTES at a time and switches to blind tries at SHALLOW_DEPTH.
KEY_BYTES = 16
SHALLOW_DEPTH = 32


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's remaining text and statistics.

    ``kept_sha256`` is the hash of the remaining bytes. In ``text``, a partially removed character
    appears as U+FFFD. Passages of over 50 words are often shorter than 400 bytes and are then
    retained, so ``n_repeated_words`` counts the words in all repeated passages of over 50 words,
    whether or not they were removed.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    # Checkpoint the small result so this search's shuffle files can be freed before the next one.
    word_counts = count_repeated_words(documents, length=51).checkpoint()
    with_counts = documents.join(word_counts, "doc_id", "left")
    return remove_repeats(
        with_counts, length=400, carry=F.col("n_repeated_words")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        F.coalesce("carried", F.lit(0)).alias("n_repeated_words"),
    )


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    whole_characters: bool = False,
    carry: Column | None = None,
    bucket_rows: int = 2000,
    keep_first: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Expects ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (start
    and end as UTF-8 byte offsets) and the ``kept`` bytes. All occurrences are removed, including
    overlapping ones and those within one document; ``keep_first`` retains the first occurrence in
    the document with the smallest id. With ``whole_characters``, spans are extended to character
    boundaries so that ``kept`` is valid UTF-8. ``carry`` is passed through as ``carried``, saving
    callers a join. ``bucket_rows`` caps the number of suffixes that must be colocated in one task;
    it affects the query plan but never the result.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    searched in full. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows
    with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    documents = _deduplicate_documents(documents, carry)
    edges = _find_repeats(documents, _ByteUnit(), length, bucket_rows, keep_first)
    added_ddl = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return documents.join(edges, "doc_id", "left").mapInArrow(
        partial(
            _remove_covered_bytes, length=length, whole_characters=whole_characters
        ),
        StructType([*documents.drop("text").schema, *StructType.fromDDL(added_ddl)]),
    )


def count_repeated_words(
    documents: DataFrame, length: int = 51, bucket_rows: int = 2000
) -> DataFrame:
    """Count the words covered by any sequence of ``length`` words that occurs more than once.

    Expects ``doc_id`` and ``text``. Returns ``doc_id`` and ``n_repeated_words`` for documents with
    a nonzero count. Words are split on any run of ASCII whitespace and compared byte for byte.
    All occurrences count, including overlapping ones and those within one document.
    Null texts, ids and ``bucket_rows`` are handled as in ``remove_repeats``.
    """
    return (
        _find_repeats(
            _deduplicate_documents(documents),
            _WordUnit(),
            length,
            bucket_rows,
            keep_first=False,
        )
        .mapInArrow(
            partial(_count_covered_words, length=length),
            "doc_id long, n_repeated_words long",
        )
        .filter(F.col("n_repeated_words") > 0)
    )


class _ByteUnit:
    """Text operations for byte-level windows."""

    width = 1

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, units: bytes) -> bytes:
        return units

    def hashes(self, units: bytes) -> np.ndarray:
        return np.frombuffer(units, np.uint8)

    def count(self, context: Column) -> Column:
        return F.length(context)

    def part(self, context: Column, start: Column, count: Column) -> Column:
        return context.substr(start, count)

    def spell(self, contexts: pa.Array) -> list[bytes]:
        return contexts.to_pylist()


class _WordUnit:
    """Text operations for word-level windows. Words in a context are separated by one space."""

    width = 4

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, units: list[bytes]) -> bytes:
        return b" ".join(units)

    def hashes(self, units: list[bytes]) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, units), np.uint32, len(units))

    def count(self, context: Column) -> Column:
        return (
            F.length(context)
            - F.octet_length(F.replace(context.cast("string"), F.lit(" ")))
            + 1
        )

    def part(self, context: Column, start: Column, count: Column) -> Column:
        words, space = context.cast("string"), F.lit(" ")
        prefix = F.call_function("substring_index", words, space, start + count - 1)
        return F.call_function("substring_index", prefix, space, -count).cast("binary")

    def spell(self, contexts: pa.Array) -> list[bytes]:
        """Dictionary-encode the contexts, replacing each word with an id of ``width`` bytes."""
        words = pc.split_pattern(contexts, b" ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        return [
            word_ids[start:end].tobytes()
            for start, end in pairwise(words.offsets.to_pylist())
        ]


_WindowUnit = _ByteUnit | _WordUnit


def _deduplicate_documents(
    documents: DataFrame, carry: Column | None = None
) -> DataFrame:
    """Return one row per id with its greatest text, as binary, and that row's ``carry`` value."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), text, *passthrough_cols)
        .repartition("doc_id")
        .withColumn("copy", F.row_number().over(doc_window))
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def _find_repeats(
    documents: DataFrame,
    unit: _WindowUnit,
    length: int,
    bucket_rows: int,
    keep_first: bool,
) -> DataFrame:
    """Return the boundaries (``edges``) of repeated-window runs for each candidate document."""
    if not 0 < length <= WINDOWS_PER_BATCH:
        raise ValueError(f"length must be between 1 and {WINDOWS_PER_BATCH}")
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")

    # Suffixes in singleton buckets need no sorting, so their text is never shuffled.
    singletons = (
        texts.mapInArrow(
            partial(_list_anchors, unit=unit, length=length),
            "doc_id long, start int, windows int, bucket long",
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("suffixes"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
            F.min("windows").alias("windows"),
        )
        .filter(F.col("suffixes") == 1)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("lone_starts"),
            F.sum("windows").alias("lone_windows"),
        )
    )
    suffix_dir = new_shared_dir(spark, "suffixes")
    (
        texts.join(singletons, "doc_id", "left")
        # Byte length is an upper bound on word count, so this filter is also safe for word windows.
        .filter(F.length("text") - length + 1 > F.coalesce("lone_windows", F.lit(0)))
        .mapInArrow(
            partial(_extract_suffixes, unit=unit, length=length),
            "doc_id long, start int, end int, bucket long, lead int, context binary, copies long",
        )
        .write.parquet(suffix_dir, compression="zstd")
    )
    suffixes = spark.read.parquet(suffix_dir)

    unique_windows = (
        _split_oversized_buckets(suffixes.drop("end"), unit, length, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(
                _scan_sorted_buckets, unit=unit, length=length, keep_first=keep_first
            ),
            "doc_id long, start int, end int",
        )
    )
    # The repeated windows are all windows of the sorted suffixes minus the unique ones.
    return (
        suffixes.select("doc_id", "start", "end")
        .unionByName(unique_windows)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("edges"))
    )


def _count_anchor_positions(length: int) -> int:
    """Count a window's candidate anchor positions, reserving its last third for hashing."""
    return max(1, 2 * length // 3)


class _AnchorFinder:
    """Selects the anchor of every window in a text using a rolling polynomial hash."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.leads = _count_anchor_positions(length)
        size = WINDOWS_PER_BATCH + length
        self.powers = np.cumprod(np.full(size + 1, HASH_BASE, np.uint64))[1:]
        self.inverses = np.cumprod(
            np.full(size, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self.places = np.arange(size, dtype=np.uint64)
        self.place_mask = np.uint64((1 << size.bit_length()) - 1)

    def runs(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (starts, ends, anchors, hashes) for window runs sharing an anchor."""
        ngram = self.length - self.leads + 1
        for offset in range(0, len(text) - self.length + 1, WINDOWS_PER_BATCH):
            chunk = text[offset : offset + WINDOWS_PER_BATCH + self.length - 1]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self.powers[: len(chunk)], out=sums[1:])
            hashes = (sums[ngram:] - sums[:-ngram]) * self.inverses[: len(sums) - ngram]
            # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
            minima = hashes & ~self.place_mask | self.places[: len(hashes)]
            covered = 1
            while covered < self.leads:
                step = min(covered, self.leads - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered += step
            is_edge = np.ones(len(minima) + 1, bool)
            np.not_equal(minima[1:], minima[:-1], out=is_edge[1:-1])
            edges = np.flatnonzero(is_edge)
            anchors = (minima[edges[:-1]] & self.place_mask).view(np.int64)
            edges += offset
            yield edges[:-1], edges[1:], anchors + offset, hashes[anchors].view(
                np.int64
            )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], unit: _WindowUnit, length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing an anchor, with the anchor hash as the bucket key."""
    finder = _AnchorFinder(length)
    for batch in split_batches_by_bytes(batches, "text", 1 << 20):
        chunks = [
            (np.full(len(starts), doc_id), starts, ends - starts, hashes)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            )
            for starts, ends, _, hashes in finder.runs(unit.hashes(unit.split(text)))
        ]
        if chunks:
            doc_ids, starts, window_counts, buckets = map(np.concatenate, zip(*chunks))
            yield pa.record_batch(
                [
                    doc_ids,
                    starts.astype(np.int32),
                    window_counts.astype(np.int32),
                    buckets,
                ],
                names=["doc_id", "start", "windows", "bucket"],
            )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], unit: _WindowUnit, length: int
) -> Iterator[pa.RecordBatch]:
    """For each anchor in a non-singleton bucket, emit the text its windows cover as ``context``.

    ``lead`` is the anchor's offset in the context. In periodic text, such as a long line of dashes,
    consecutive contexts are identical and are collapsed into one row, with the count in ``copies``.
    """
    finder = _AnchorFinder(length)
    fields = {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "bucket": pa.int64(),
    }
    schema = pa.schema(
        fields | {"lead": pa.int32(), "context": pa.binary(), "copies": pa.int64()}
    )

    def iter_suffixes(document: dict) -> Iterator[tuple]:
        text = unit.split(document["text"])
        singleton_starts = set(document["lone_starts"] or ())
        for chunk in finder.runs(unit.hashes(text)):
            runs = (
                (
                    (bucket, anchor - start, unit.join(text[start : end + length - 1])),
                    start,
                    end,
                )
                for start, end, anchor, bucket in zip(
                    *(column.tolist() for column in chunk)
                )
            )
            for suffix, group in groupby(runs, key=lambda run: run[0]):
                spans = [(start, end) for _, start, end in group]
                if spans[0][0] not in singleton_starts:
                    yield document["doc_id"], spans[0][0], spans[-1][1], *suffix, len(
                        spans
                    )

    suffixes = (
        suffix
        for batch in split_batches_by_bytes(batches, "text", 1 << 20)
        for document in batch.to_pylist()
        for suffix in iter_suffixes(document)
    )
    while rows := list(islice(suffixes, SUFFIXES_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _split_oversized_buckets(
    suffixes: DataFrame, unit: _WindowUnit, length: int, bucket_rows: int
) -> DataFrame:
    """Split buckets to at most ``bucket_rows`` rows, keeping equal windows in the same bucket.

    Duplicate contexts in an oversized bucket are merged first. If it is still oversized, its
    windows are split into bands by lead. The narrower the band, the longer the substring its
    windows share, and that substring is hashed into the new bucket key. In the worst case, bands
    narrow to a single lead and each bucket holds one distinct window.
    """
    completed = []
    band_width = _count_anchor_positions(length)
    merged = False
    # There is at most one oversized bucket per ``bucket_rows`` rows, so the keys fit in few files.
    n_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_files = math.ceil(n_partitions / bucket_rows)
    n_tasks = n_partitions
    while not (merged and band_width == 1):
        bucket_sizes = suffixes.groupBy("bucket").agg(F.count("*").alias("crowd"))
        skewed = bucket_sizes.filter(F.col("crowd") > bucket_rows)
        skewed = (
            skewed.coalesce(n_tasks) if merged else skewed.repartition(n_files)
        ).checkpoint()
        n_skewed_rows = skewed.agg(F.sum("crowd")).first()[0]
        if not n_skewed_rows:
            break
        # Later iterations usually have few rows, so avoid a task and a file per shuffle partition.
        n_tasks = min(n_partitions, math.ceil(n_skewed_rows / bucket_rows))
        with_sizes = skew_safe_lookup(suffixes, skewed, "bucket", spread_by="doc_id")
        completed.append(with_sizes.filter(F.col("crowd").isNull()).drop("crowd"))
        suffixes = with_sizes.filter(F.col("crowd").isNotNull())
        if merged:
            band_width = math.ceil(band_width / 4)
            lead = F.col("lead")
            context = F.col("context")
            band = F.col("band")
            last_lead = lead - (unit.count(context) - length)
            high = F.least(lead, band + band_width - 1)
            low = F.greatest(last_lead, band)
            common_substring = unit.part(
                context, lead - band + 1, F.lit(length - band_width + 1)
            )
            suffixes = suffixes.withColumn(
                "band",
                F.explode(
                    F.sequence(
                        last_lead - last_lead % band_width, lead, F.lit(band_width)
                    )
                ),
            ).select(
                "doc_id",
                (F.col("start") + lead - high).alias("start"),
                F.xxhash64(band, common_substring).alias("bucket"),
                high.alias("lead"),
                unit.part(context, lead - high + 1, high - low + length).alias(
                    "context"
                ),
                "copies",
            )
        # Only the first occurrence of a duplicate context needs its position preserved.
        global_position = F.col("doc_id").cast("decimal(19,0)") * 2**31 + F.col("start")
        suffixes = (
            suffixes.groupBy("bucket", "lead", "context")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.min_by("start", global_position).alias("start"),
                F.sum("copies").alias("copies"),
            )
            .coalesce(n_tasks)
            .checkpoint()
        )
        merged = True
    return reduce(DataFrame.unionByName, completed, suffixes)


def _scan_sorted_buckets(
    batches: Iterator[pa.RecordBatch], unit: _WindowUnit, length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Find the unique windows in a partition sorted by bucket, in batches of complete buckets."""
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start:
            yield _find_unique_windows(
                rows.slice(0, last_bucket_start), unit, length, keep_first
            )
        buffered = rows.slice(last_bucket_start)
    if buffered is not None:
        yield _find_unique_windows(buffered, unit, length, keep_first)


def _find_unique_windows(
    rows: pa.RecordBatch, unit: _WindowUnit, length: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the runs of windows that are unique in these buckets, and therefore in the corpus.

    With ``keep_first``, the first occurrence of a repeated window is also treated as unique.
    """
    if keep_first:
        anchors = rows["start"].to_numpy() + rows["lead"].to_numpy()
        rows = rows.take(np.lexsort([anchors, rows["doc_id"].to_numpy()]))
    contexts = unit.spell(rows["context"])
    leads = rows["lead"].to_numpy()
    last_leads = leads - np.array(
        [len(context) // unit.width - length for context in contexts]
    )
    copies = rows["copies"].to_numpy()
    anchored = list(zip(contexts, (leads * unit.width).tolist()))
    forward_rank, forward_lcp = _build_suffix_array(
        [text[lead:] for text, lead in anchored]
    )
    reverse_rank, reverse_lcp = _build_suffix_array(
        [text[:lead][::-1] for text, lead in anchored]
    )
    forward_lcp = forward_lcp // unit.width
    reverse_lcp = reverse_lcp // unit.width

    is_unique = np.zeros((len(rows), _count_anchor_positions(length)), bool)
    for lead in range(last_leads.min(), leads.max() + 1):
        candidates = np.flatnonzero((last_leads <= lead) & (lead <= leads))
        reverse_groups = np.cumsum(reverse_lcp < lead)[reverse_rank[candidates]]
        forward_groups = np.cumsum(forward_lcp < length - lead)[
            forward_rank[candidates]
        ]
        group_keys = forward_groups * (len(rows) + 1) + reverse_groups
        if keep_first:
            is_unique[candidates[np.unique(group_keys, return_index=True)[1]], lead] = (
                True
            )
        else:
            _, group_ids = np.unique(group_keys, return_inverse=True)
            is_unique[candidates, lead] = (
                np.bincount(group_ids, copies[candidates])[group_ids] == 1
            )

    row_indices, edges = np.nonzero(
        np.diff(is_unique, axis=1, prepend=False, append=False)
    )
    row_indices = row_indices[::2]
    anchors = rows["start"].to_numpy()[row_indices] + leads[row_indices]
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(row_indices),
            "start": (anchors - edges[1::2] + 1).astype(np.int32),
            "end": (anchors - edges[::2] + 1).astype(np.int32),
        }
    )


def _build_suffix_array(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank and the LCP array (prefix length shared with the previous rank)."""
    order = deep_shallow_sort(suffixes)
    lcp = [
        _common_prefix_length(suffixes[a], suffixes[b])
        for a, b in zip(order, order[1:])
    ]
    return np.argsort(order), np.array([0, *lcp])


def deep_shallow_sort(strings: list[bytes]) -> list[int]:
    """Return the indices that sort the strings in ascending order (Manzini and Ferragina, 2004).

    Multikey quicksort orders them by their first ``SHALLOW_DEPTH`` bytes. Remaining ties tend to
    share long prefixes that quicksort would rescan repeatedly, so they are sorted with blind tries.
    """
    order = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 1:
            order += group
        elif depth >= SHALLOW_DEPTH:
            order += _blind_trie_sort(strings, group)
        else:
            keys = [strings[index][depth : depth + KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            lower, equal, higher = [], [], []
            for index, key in zip(group, keys):
                (equal if key == pivot else lower if key < pivot else higher).append(
                    index
                )
            stack += [(higher, depth), (equal, depth + KEY_BYTES), (lower, depth)]
    return order


def _blind_trie_sort(strings: list[bytes], indices: list[int]) -> list[int]:
    """Sort ``indices`` by their strings using a blind trie, which stores only branching positions.

    An internal node is a (depth, children) pair, with children keyed by their byte at that depth.
    A leaf lists the indices of equal strings. Insertion descends to a leaf without checking the
    skipped bytes, then compares against that leaf once to find the actual branching depth.
    """
    root = {b"": [indices[0]]}
    for index in indices[1:]:
        string, node = strings[index], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_string = strings[node[0]]
        if leaf_string == string:
            node.append(index)
            continue
        lcp = _common_prefix_length(string, leaf_string)
        parent, edge = root, b""
        while isinstance(node := parent.get(edge), tuple) and node[0] <= lcp:
            parent, edge = node[1], string[node[0] : node[0] + 1]
        if node is None:
            parent[edge] = [index]
        else:
            branches = {
                leaf_string[lcp : lcp + 1]: node,
                string[lcp : lcp + 1]: [index],
            }
            parent[edge] = (lcp, branches)

    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][edge] for edge in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix of two strings."""
    if left == right:
        return len(left)
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def _repeated_runs(edges: list[int] | None) -> Iterator[tuple[int, int]]:
    """Return runs of repeated windows: those with an odd number of ``edges`` at or before them."""
    boundaries = set()
    for edge in edges or ():
        boundaries ^= {edge}
    boundaries = sorted(boundaries)
    return zip(boundaries[::2], boundaries[1::2])


def _count_covered_words(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Count the words covered by repeated windows in each document."""
    for batch in batches:
        counts = []
        for edges in batch["edges"]:
            count = prev_end = 0
            for start, run_end in _repeated_runs(edges.as_py()):
                end = run_end + length - 1
                count += end - max(start, prev_end)
                prev_end = end
            counts.append(count)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_repeated_words": pa.array(counts, pa.int64()),
            }
        )


def _remove_covered_bytes(
    batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by repeated windows."""
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_batches_by_bytes(batches, "text", 1 << 22):
        texts, all_spans, deduped = batch["text"].to_pylist(), [], []
        for text, edges in zip(texts, batch["edges"].to_pylist()):
            spans = []
            for start, run_end in _repeated_runs(edges):
                end = run_end + length - 1
                while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
                    start -= 1
                while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
            bounds = [0, *(offset for span in spans for offset in span), len(text)]
            deduped.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
            all_spans.append(spans)
        yield (
            batch.drop_columns(["text", "edges"])
            .append_column(
                "n_bytes", pa.array([len(text) for text in texts], pa.int64())
            )
            .append_column("spans", pa.array(all_spans, span_type))
            .append_column("kept", pa.array(deduped, pa.binary()))
        )
