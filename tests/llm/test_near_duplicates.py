"""Test SimHash clusters, cosine clusters and connected components against brute-force results."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boretrace.llm import near_duplicates
from boretrace.llm.bounds import skew_safe_lookup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    reference_connected_components,
    write_tables,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_simhash_clusters_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 40_000), "a b c " * 30]
    for _ in range(10):
        words = generate_text(rng, 500).split()
        for _ in range(8):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(500)] = "Changed"
    rows = list(enumerate(texts, -5))
    rows.append(rows[20])
    data_dir = write_tables(tmp_path, documents=[*rows, (None, "without an id")])

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    actual = near_duplicates.simhash_near_duplicates(spark, data_dir).collect()
    assert sorted(actual) == sorted(
        (i, f"{fingerprints[i]:016x}", components[i]) for i, _ in rows
    )


@pytest.mark.parametrize("max_distance, segments", [(2, 8), (3, 8), (1, 4)])
def test_pigeonring_finds_all_pairs_regardless_of_bit_positions(
    spark, max_distance, segments
):
    base = random.Random(2).getrandbits(64)
    bit_positions = [0, 7, 8, 17, 26, 35, 44, 53, 56, 63]
    bit_flips = [
        bits for count in range(4) for bits in combinations(bit_positions, count)
    ]
    fingerprints = [base ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "node long, fingerprint long"
    )

    actual = near_duplicates.find_pigeonring_pairs(df, max_distance, segments).collect()
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }
    assert set(map(tuple, actual)) == expected


def test_connected_components_of_path_and_star_graphs(spark, salted_joins):
    edges = (
        [(i, i + 1) for i in range(24)] + [(150, i) for i in range(100, 200)] + [(3, 4)]
    )
    components_df = near_duplicates.connected_components(
        spark.createDataFrame(edges, ["left", "right"])
    )
    assert sorted(components_df.collect()) == [(i, 0) for i in range(25)] + [
        (i, 100) for i in range(100, 200)
    ]


def test_skew_safe_lookup_salts_hot_keys(spark, salted_joins, capsys):
    skewed_df = spark.range(900).withColumn("key", F.least("id", F.lit(100)))
    lookup_df = spark.range(99, 101).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    joined_df = skew_safe_lookup(skewed_df, lookup_df, "key", spread_by="id")
    assert dict(joined_df.groupBy("fact").count().collect()) == {
        None: 99,
        -99: 1,
        -100: 800,
    }
    joined_df.explain()
    assert re.search(
        r"Join \[key#\d+L, salt#\d+L\].*LeftOuter", capsys.readouterr().out
    )


def make_edge_case_vectors() -> list[list[float] | None]:
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 20)).tolist()
    for centroid in rng.normal(size=(6, 20)):
        vectors += (centroid + 0.3 * rng.normal(size=(25, 20))).tolist()
    vectors += [vectors[0]] * 5 + [[4 * x for x in vectors[1]], vectors[160]]
    vectors += [None, [], [0.0] * 20, [0.0] * 20]
    vectors += [
        [invalid_value, *vectors[2][1:]]
        for invalid_value in (None, math.nan, math.inf)
        for _ in range(2)
    ]
    # The first two of these have a cosine similarity of exactly 0.9.
    vectors += [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
        [-1.0],
    ]
    return [
        v and [x if x is None else float(np.float32(x)) for x in v] for v in vectors
    ]


def reference_cosine_groups(vectors: list) -> list[tuple[int, int, int]]:
    valid_vectors = {
        i: np.array(vector)
        for i, vector in enumerate(vectors)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_vectors.items(), 2)
        if len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.9
    ]
    components = reference_connected_components(range(len(vectors)), edges)
    return [
        (i, sum(i in edge for edge in edges), components[i])
        for i in range(len(vectors))
    ]


def test_cosine_clusters_match_brute_force(spark, tmp_path):
    vectors = make_edge_case_vectors()
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8])]
    data_dir = write_tables(tmp_path, embeddings=rows)
    actual = near_duplicates.embedding_near_duplicates(spark, data_dir).collect()
    assert sorted(actual) == [
        (*row, row[0] == row[2]) for row in reference_cosine_groups(vectors)
    ]


def test_cosine_clusters_are_unchanged_by_fine_grids_and_small_tiles(spark):
    vectors = make_edge_case_vectors()
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id int, embedding array<double>"
    )
    clusters_df = near_duplicates.cluster_by_cosine(
        df, block_width=3, cell_rows=12, tile_rows=40
    )
    assert sorted(clusters_df.collect()) == reference_cosine_groups(vectors)


@pytest.fixture(scope="module")
def borderline(spark) -> tuple[DataFrame, np.ndarray]:
    """Return vector pairs just above or below 0.9 cosine similarity, and brute-force node degrees."""
    rng = np.random.default_rng(5)
    bases, _ = np.linalg.qr(rng.normal(size=(1500, 64, 2)))
    angles = np.arccos(0.9 + rng.uniform(-1e-4, 1e-4, (1500, 1)))
    rotated = np.cos(angles) * bases[..., 0] + np.sin(angles) * bases[..., 1]
    vectors = np.vstack([bases[..., 0], rotated])
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df, (vectors @ vectors.T >= 0.9).sum(axis=1) - 1


@pytest.mark.parametrize("budget_factor, least_recall", [(1.0, 1.0), (0.7, 0.9)])
def test_recall_near_threshold_against_brute_force(
    borderline, budget_factor, least_recall
):
    df, expected = borderline
    clusters_df = near_duplicates.cluster_by_cosine(
        df, cell_rows=1500, budget_factor=budget_factor
    )
    actual = clusters_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert 0.4 < expected.mean() < 0.6
    assert (actual <= expected).all()
    assert actual.sum() >= least_recall * expected.sum()


def test_dense_cluster_counts_each_edge_once_across_leaves_and_tiles(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=32) + 0.3 * rng.normal(size=(1200, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(enumerate(vectors.tolist()), ["vec_id", "embedding"])
    clusters_df = near_duplicates.cluster_by_cosine(df, cell_rows=300, tile_rows=700)
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert expected.mean() > 300
    assert (
        clusters_df.toArrow().sort_by("vec_id")["n_links"].to_pylist()
        == expected.tolist()
    )


def test_empty_tables_produce_no_clusters(spark, no_corpus):
    assert near_duplicates.simhash_near_duplicates(spark, no_corpus).collect() == []
    assert near_duplicates.embedding_near_duplicates(spark, no_corpus).collect() == []
