"""Test sequence packing against exact optimal solutions, and check sharding invariants."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boretrace.llm import batching
from boretrace.llm.batching import Shard
from boretrace.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Solve bin packing exactly by tracking the best (sequence count, last load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if subset >> i & 1
        ]
        best.append(
            min(
                (count, load + size) if load + size <= capacity else (count + 1, size)
                for (count, load), size in transitions
            )
        )
    return best[-1][0]


def expand_layouts(layouts: list[batching.SequenceLayout]) -> list[list[int]]:
    """Expand layouts into one list of chunk lengths per sequence."""
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, copies in layouts
        for _ in range(copies)
    ]


def test_fixing_dominant_sequences_preserves_optimality():
    rng, sizes = random.Random(11), Counter()
    for _ in range(600):
        min_length, max_length = rng.choice([(1, 40), (8, 22), (10, 30)])
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(0, 9))
        ]
        lengths = rng.choice([lengths, (lengths[:3] * 3)[: len(lengths)]])
        layouts, remaining_counts = batching.fix_dominant_sequences(
            Counter(lengths), 40
        )
        fixed, remaining = expand_layouts(layouts), list(
            Counter(remaining_counts).elements()
        )
        assert sorted(sum(fixed, remaining)) == sorted(lengths)
        assert all(sum(sequence) <= 40 for sequence in fixed)
        assert len(fixed) + optimal_sequence_count(
            remaining, 40
        ) == optimal_sequence_count(lengths, 40)
        sizes.update(map(len, fixed))
    assert set(sizes) == {1, 2, 3}


def test_best_fit_selects_fullest_sequence_that_fits():
    assert expand_layouts(
        batching.pack_best_fit_decreasing(Counter([1, 4, 5, 7]), 10)
    ) == [[5, 4, 1], [7]]
    rng = random.Random(14)
    for _ in range(100):
        lengths, loads = rng.choices(rng.sample(range(1, 41), 7), k=90), []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 40), default=0)
            loads = [
                *(Counter(loads) - Counter([best_load])).elements(),
                best_load + length,
            ]
        sequences = expand_layouts(
            batching.pack_best_fit_decreasing(Counter(lengths), 40)
        )
        assert sorted(sum(sequences, [])) == sorted(lengths)
        assert sorted(map(sum, sequences)) == sorted(loads)


def test_layout_count_is_bounded_for_billions_of_chunks():
    length_counts = {length: 10**10 // (200 + length) for length in range(1, 4097)}
    fixed, remaining_counts = batching.fix_dominant_sequences(length_counts, 4096)
    layouts = fixed + batching.pack_best_fit_decreasing(remaining_counts, 4096)
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert len(layouts) <= 4 * 4096
    assert (
        total_tokens / 4096
        <= sum(layout.copies for layout in layouts)
        < 1.01 * total_tokens / 4096
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(12)
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, generate_text(rng, 9000)]
    texts += [generate_text(rng, rng.randrange(1200)) for _ in range(120)]
    rows = [*enumerate(texts), (20, texts[20])]
    return rows, write_tables(tmp_path_factory.mktemp("corpus"), documents=rows)


def test_packing_is_complete_contiguous_and_near_optimal(spark, corpus):
    rows, data_dir = corpus
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))

    actual = batching.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    loads = Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= 4096
    assert len(loads) <= math.ceil(loads.total() / 4096) + 1


def test_sequences_preserve_chunk_order_regardless_of_partitioning(spark):
    rows = [
        (i, 0, 1 + i % 7, bytes([i, 0, 0, 0]) * (1 + i % 7), "x", "y")
        for i in range(200)
    ]
    chunks_df = spark.createDataFrame(
        rows, ["doc_id", "piece", "length", "ids", "offset", "row"]
    )
    packed_df = batching.pack_chunks(chunks_df, 16)
    repartitioned_df = batching.pack_chunks(chunks_df.repartition(5, "ids"), 16)
    assert sorted(packed_df.collect()) == sorted(repartitioned_df.collect())
    sequences = batching.assemble_sequences(packed_df).collect()
    assert sorted(chunk.doc_id for row in sequences for chunk in row.pieces) == list(
        range(200)
    )
    for row in sequences:
        assert row.ids == b"".join(rows[chunk.doc_id][3] for chunk in row.pieces)
        assert len(row.ids) <= 4 * 16


def test_documents_get_contiguous_slots_and_move_only_to_new_shard(spark, corpus):
    rows, data_dir = corpus
    actual = batching.document_shards(spark, data_dir).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in encoded_rows
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    slots_by_shard = defaultdict(list)
    for row in actual:
        assert 0 <= row.shard < 16 and row.grown_shard in (row.shard, 16)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_shard_assignment(key: int, shards: list[Shard]) -> int:
    """Pick a shard by weighted rendezvous hashing, taking the lowest score at each tree level."""
    seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
    region_pattern = "{0.generation}/{0.region}"
    for pattern in (region_pattern, region_pattern + "/{0.rack}", "{0.number}"):
        scores = {}
        for name in map(pattern.format, shards):
            uniform = (
                (xxhash.xxh64_intdigest(name.encode(), seed) >> 12) + 0.5
            ) / 2**52
            weight = sum(
                shard.weight for shard in shards if pattern.format(shard) == name
            )
            scores[name] = -math.log(uniform) / weight
        shards = [
            shard
            for shard in shards
            if pattern.format(shard) == min(scores, key=scores.get)
        ]
    return shards[0].number


def test_shard_assignment_matches_reference(spark, corpus):
    shards = [
        Shard(shard_id, f"region-{shard_id // 8}", f"rack-{shard_id // 4}")
        for shard_id in range(16)
    ]
    expanded_shards = [*shards, Shard(16, "region-0", "rack-0", generation=1)]
    for row in batching.document_shards(spark, corpus[1]).collect():
        assert row.shard == reference_shard_assignment(row.doc_id, shards)
        assert row.grown_shard == reference_shard_assignment(
            row.doc_id, expanded_shards
        )


def test_shard_sizes_follow_weights_and_rebalancing_stays_within_subtree(spark):
    shards = [Shard(n, f"r{n // 4}", f"k{n // 2}", weight=1 + n % 2) for n in range(8)]
    reweighted_shards = [
        shards[0]._replace(weight=2),
        shards[1]._replace(weight=1),
        *shards[2:],
    ]
    expanded_shards = [*shards, Shard(8, "r0", "k0", weight=3, generation=1)]
    shard_cols = [
        batching.shard_for_key(F.col("id"), tree)
        for tree in (shards, reweighted_shards, expanded_shards)
    ]
    assignments = (
        spark.range(60_000)
        .select(*shard_cols)
        .toDF("before", "swapped", "grown")
        .toArrow()
    )
    before, after_swap, after_expansion = (
        column.to_numpy() for column in assignments.columns
    )

    assert np.bincount(before) == pytest.approx([5000, 10_000] * 4, rel=0.05)
    moved = before != after_swap
    assert set(zip(before[moved], after_swap[moved])) == {(1, 0)}
    assert set(after_expansion[before != after_expansion]) == {8}
    assert np.mean(after_expansion == 8) == pytest.approx(3 / 15, rel=0.05)


def test_write_shards_handles_null_keys_and_column_name_collisions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(None, "a"), (None, "b"), *enumerate("cdefgh")]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    batching.write_shards(
        documents_df, f"{tmp_path}/shards", [Shard(4, "region", "rack")]
    )
    written_rows = spark.read.parquet(f"{tmp_path}/shards/shard=4").collect()
    assert sorted(row.slot for row in written_rows) == list(range(8))
    assert {(row.key, row.rank, row.given) for row in written_rows} == {("extra",) * 3}


def test_empty_input_returns_no_sequences_or_shards(spark, no_corpus):
    assert batching.packed_sequences(spark, no_corpus).collect() == []
    assert batching.document_shards(spark, no_corpus).collect() == []


def test_skewed_group_maps_to_one_shard_but_is_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = F.when(F.col("id") < 1500, "hot").when(
        F.col("id") < 1900, F.col("id").cast("string")
    )
    df = session.range(2000).select(F.col("id").alias("doc_id"), source.alias("source"))
    shards = [
        Shard(shard_id, "region", f"rack-{shard_id // 2}") for shard_id in range(4)
    ]

    sharded_df = batching.assign_shards(df, shards, group="source")
    actual = sharded_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert sorted(actual["doc_id"]) == list(range(2000))
    assert actual.groupby("source", dropna=False)["shard"].nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard").slot
    )
    assert actual[actual["source"] == "hot"]["task"].value_counts().max() < 500
