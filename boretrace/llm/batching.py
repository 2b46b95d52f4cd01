"""Pack documents into training sequences and assign them to shards."""

import json
import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.llm.bounds import split_batches_by_bytes
from boretrace.llm.tokens import TEXT_BYTES_AT_ONCE, make_text_encoder
from boretrace.operators.skew import with_window_columns
from boretrace.sources.storage import new_shared_dir

# Number of hash buckets per shard. Rows are numbered independently within each bucket.
SLOT_RANGES = 1024


class SequenceLayout(NamedTuple):
    """A packing pattern of (chunk length, count) ``runs``, used by ``copies`` sequences."""

    runs: tuple[tuple[int, int], ...]
    copies: int


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document chunk to a position in a sequence of at most 4096 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    chunks = tokenize_and_chunk(
        documents, capacity=4096, end_id=1, tokenizer_file=tokenizer_file
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096
    )


def tokenize_and_chunk(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` as packed little-endian uint32. Null text is treated as empty and yields
    only the end token. Duplicate rows yield duplicate chunks. Rows with a null ``doc_id`` are
    dropped, and other columns are ignored.
    """
    encode = make_text_encoder(documents.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
            ids, token_counts = encode(batch["text"])
            chunk_counts = (token_counts + capacity - 1) // capacity
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx))
                - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
            )
            lengths = np.minimum(capacity, token_counts[doc_idx] - chunk_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        .mapInArrow(
            chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Chunks of equal length are interchangeable, so bin packing only needs a length histogram with
    at most ``capacity`` entries. Sequences that provably belong to an optimal packing are fixed
    first, and the remainder is packed with best-fit decreasing. Spark then ranks the chunks of each
    length and maps each rank to a slot in those layouts. The corpus is therefore packed as a single
    problem instance at any scale, and the result is independent of partitioning.

    Chunks of equal length are ordered by ``doc_id`` and ``piece``; duplicates each get a slot.
    Other columns are preserved, and existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input returns no rows. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    spark = chunks.sparkSession
    staging_dir = new_shared_dir(spark, "pieces")
    chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
    ).write.parquet(staging_dir, compression="zstd")
    staged = spark.read.parquet(staging_dir)
    sizes = staged.select("row", "given.doc_id", "given.piece", "given.length")

    length = F.col("length")
    counts = dict(
        sizes.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"a piece must have between 1 and {capacity} tokens")
    fixed, remaining = fix_dominant_sequences(counts, capacity)
    # Safe to broadcast: capacity bounds the table size, with a few layouts per length and runs of
    # distinct lengths in each layout.
    slots = F.broadcast(
        spark.createDataFrame(
            _build_slot_table(fixed + pack_best_fit_decreasing(remaining, capacity))
        )
    )

    ranked = with_window_columns(
        sizes,
        partition_by=["length"],
        order_by=["doc_id", "piece", "row"],
        split=F.lit(True),
        running_sum={"rank": F.lit(1)},
    )
    index = F.col("rank") - F.col("first_rank")
    per_seq = F.col("each")
    in_run = (length == F.col("run_length")) & index.between(
        0, per_seq * F.col("copies") - 1
    )
    assignments = ranked.join(slots, in_run).select(
        "row",
        (F.col("first_sequence") + F.call_function("div", index, per_seq)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + index % per_seq * length).alias("offset"),
    )
    return staged.join(assignments, "row").select("given.*", "sequence_id", "offset")


def _build_slot_table(layouts: list[SequenceLayout]) -> pa.Table:
    """Build a lookup table with the starting rank, sequence id and offset of each layout run."""
    rows = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for runs, copies in layouts:
        offset = 0
        for length, per_seq in runs:
            rows.append(
                (
                    length,
                    per_seq,
                    copies,
                    assigned_counts[length] + 1,
                    next_sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += per_seq * copies
            offset += per_seq * length
        next_sequence_id += copies
    names = [
        "run_length",
        "each",
        "copies",
        "first_rank",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and ordered ``pieces``."""
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.transform(chunks, lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


def fix_dominant_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[SequenceLayout], dict[int, int]]:
    """Return layouts that belong to an optimal packing, and the remaining chunk counts by length.

    Implements the Martello-Toth reduction ("Lower bounds and reduction procedures for the bin
    packing problem", 1990). A set of chunks dominates another if the other can be partitioned into
    subsets that each fit in place of one of its chunks. For each chunk, longest first, a set of up
    to three that dominates every other set containing that chunk is fixed and removed from the
    instance. Dominance still holds as chunks are removed, so the set is repeated as many times as
    the counts allow.
    """
    lengths, fixed = np.arange(capacity + 1), []
    counts = np.array(
        [length_counts.get(length, 0) for length in range(capacity + 1)], np.int64
    )
    for length in sorted(length_counts, reverse=True):
        while counts[length]:
            other_counts = counts - (lengths == length)
            # The dominance checks need at most three chunks of each length.
            candidates = np.repeat(lengths, np.minimum(other_counts, 3))
            dominant_lengths = _find_dominant_lengths(
                candidates, other_counts, capacity - length
            )
            if dominant_lengths is None:
                break
            runs = Counter([length, *map(int, dominant_lengths)])
            copies = min(int(counts[size]) // per_seq for size, per_seq in runs.items())
            counts[list(runs)] -= [per_seq * copies for per_seq in runs.values()]
            fixed.append(SequenceLayout(tuple(runs.items()), copies))
    return fixed, {
        length: int(counts[length]) for length in length_counts if counts[length]
    }


def _find_dominant_lengths(
    candidates: np.ndarray, counts: np.ndarray, residual: int
) -> list[int] | None:
    """Return the lengths that provably fill the ``residual`` capacity best, or None if unproven.

    ``candidates`` must be sorted in ascending order.
    """
    num_fitting = bisect_right(candidates, residual)
    if num_fitting == 0:
        return []
    longest = candidates[num_fitting - 1]
    if (
        longest == residual
        or num_fitting == 1
        or candidates[0] + candidates[1] > residual
    ):
        return [longest]
    if num_fitting > 2 and sum(candidates[:3]) <= residual:
        return None

    # At most two chunks fit. Pair each length with the largest equal or shorter one that fits.
    sizes = np.flatnonzero(counts[: longest + 1])
    limits = np.minimum(residual - sizes, sizes - (counts[sizes] == 1))
    pair_idx = np.searchsorted(sizes, limits, "right") - 1
    pair_totals = np.where(pair_idx >= 0, sizes + sizes[pair_idx], 0)
    if longest >= pair_totals.max():
        return [longest]
    if pair_totals[-1] == pair_totals.max():
        second = int(sizes[pair_idx[-1]])
        next_idx = bisect_right(candidates, second)
        if (
            next_idx + 1 >= len(candidates)
            or candidates[next_idx] + candidates[next_idx + 1] > residual
        ):
            return [longest, second]
    return None


def pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Place each chunk, longest first, in the sequence where it leaves the least residual capacity.

    The chosen sequence remains the best fit until no more chunks of that length fit, and its copies
    are chosen next. All copies of a layout can therefore be filled in one step.
    """
    layouts = []
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(layouts, (length,))
            has_fit = best_idx < len(layouts)
            residual, runs, copies = (
                layouts.pop(best_idx) if has_fit else (capacity, (), remaining)
            )
            per_seq = min(residual // length, remaining)
            num_filled = min(copies, remaining // per_seq)
            insort(
                layouts,
                (residual - per_seq * length, (*runs, (length, per_seq)), num_filled),
            )
            if has_fit and num_filled < copies:
                insort(layouts, (residual, runs, copies - num_filled))
            remaining -= per_seq * num_filled
    return [SequenceLayout(runs, copies) for _, runs, copies in layouts]


class Shard(NamedTuple):
    """A shard's location in the region/rack topology. Shards added together share a generation."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, and compute its shard after adding a 17th."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = [
        Shard(number, f"region-{number // 8}", f"rack-{number // 4}")
        for number in range(16)
    ]
    expanded = [*shards, Shard(16, "region-0", "rack-0", generation=1)]
    content = F.coalesce("text", F.lit("")).cast("binary")
    sizes = documents.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(sizes, shards).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), expanded)
    )


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return a key's shard number using hierarchical weighted rendezvous hashing.

    Selection goes from region to rack to shard. At each level, every child is scored with an
    exponential variate derived from the hash of the key and the child's name, divided by its
    subtree weight, and the lowest score is selected. Shards thus receive keys in proportion to
    their weight, and a key only moves into or out of a subtree whose weight changes.

    Each generation forms separate subtrees over the same regions and racks. Adding shards as a new
    generation therefore only moves keys to the new shards, never between existing ones.
    """
    if not shards or min(shard.weight for shard in shards) <= 0:
        raise ValueError("there must be shards, and all must have a positive weight")
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must be distinct")
    regions = defaultdict(lambda: defaultdict(list))
    for shard in shards:
        region = f"{shard.generation}/{shard.region}"
        leaf = {"name": str(shard.number), "weight": shard.weight}
        regions[region][f"{region}/{shard.rack}"].append(leaf)

    def build_node(name: str, children: list[dict]) -> dict:
        weight = math.fsum(child["weight"] for child in children)
        return {"name": name, "weight": weight, "children": children}

    def score(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5) / (
            1 << 52
        )
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child")
        )

    tree = [
        build_node(region, [build_node(rack, leaves) for rack, leaves in racks.items()])
        for region, racks in regions.items()
    ]
    leaf_type = "array<struct<name: string, weight: double>>"
    rack_type = f"array<struct<name: string, weight: double, children: {leaf_type}>>"
    region_type = f"array<struct<name: string, weight: double, children: {rack_type}>>"
    region = F.array_min(
        F.transform(F.from_json(F.lit(json.dumps(tree)), region_type), score)
    )
    rack = F.array_min(F.transform(region["child"]["children"], score))
    leaf = F.array_min(F.transform(rack["child"]["children"], score))
    return leaf["child"]["name"].cast("int")


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    group: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's 0-based index in a deterministic shuffle of its shard.

    ``key`` should be unique. Rows with equal keys, including null, share a shard and get
    consecutive slots. Other columns are preserved, and existing ``shard`` and ``slot`` columns are
    replaced. No task processes a whole shard: rows are numbered within hash buckets, then offset by
    the cumulative bucket sizes.

    To co-locate related rows, such as those from one source or duplicates of a text, pass their
    column as ``group``. It becomes the shard key, with null treated as one group. ``key`` still
    determines the slot, so even a heavily skewed group is numbered across many tasks. Empty input
    returns no rows.
    """
    bucketed = (
        df.drop("shard", "slot")
        .select(
            F.col(key).alias("key"),
            F.struct("*").alias("given"),
            shard_for_key(F.col(group or key), shards).alias("shard"),
        )
        .withColumn("rank", F.xxhash64("key"))
        .withColumn("range", F.pmod("rank", F.lit(SLOT_RANGES)))
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    bucket_offsets = (
        bucketed.groupBy("shard", "range")
        .agg(F.count("*").alias("rows"))
        .select(
            "shard",
            "range",
            (F.sum("rows").over(shard_window) - F.col("rows")).alias("first"),
        )
    )
    bucket_window = Window.partitionBy("shard", "range").orderBy("rank", "key")
    return bucketed.join(bucket_offsets, ["shard", "range"]).select(
        "given.*",
        "shard",
        (F.col("first") + F.row_number().over(bucket_window) - 1).alias("slot"),
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Sequence[Shard],
    key: str = "doc_id",
    group: str | None = None,
) -> None:
    """Write the rows and their slots as Parquet, partitioned by ``shard``."""
    (
        assign_shards(df, shards, key, group)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )
