"""Near-duplicate detection for documents (SimHash) and embeddings (cosine similarity).

Both searches are exact. Identical fingerprints or vectors are deduplicated first, so a duplicate
group of any size costs one row in the search. Matches are then grouped into connected components.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from operator import and_
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from boretrace.llm.bounds import skew_safe_lookup
from boretrace.sources.storage import ensure_checkpoint_dir

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15

# Rotated unit vectors are scaled to this norm and quantized to integer codes. Their squared
# distances are exact in float32, so all tasks agree on which block budgets a pair satisfies.
CODE_LENGTH = 1024
ROTATION_SEED = 7
VALUES_PER_BATCH = 1 << 18
# Maximum number of neighbouring codes that share one range query within a task.
LEAF_ROWS = 256
# Small enough to fit in the per-core CPU cache.
DISTANCES_PER_BATCH = 1 << 17

EDGES_PER_TASK = 250_000


class _DistanceBounds(NamedTuple):
    """Total and per-block bounds on the squared distance between codes of matching vectors."""

    min_cosine: float
    block_width: int
    factor: float

    def whole(self, dimensions: int) -> int:
        """Return the maximum squared distance, allowing a rounding error of 1 per coordinate."""
        distance = CODE_LENGTH * math.sqrt(2 - 2 * self.min_cosine) + math.sqrt(
            dimensions
        )
        return math.ceil(distance**2)

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return the coordinate slice and squared-distance budget of each block."""
        dim_budget = self.factor * self.whole(dimensions) / dimensions
        width = self.block_width
        spans = [
            (start, min(start + width, dimensions))
            for start in range(0, dimensions, width)
        ]
        return [
            (slice(start, end), math.ceil(dim_budget * (end - start)))
            for start, end in spans
        ]


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return cluster_by_simhash(documents, shingle_words=3, max_distance=2).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9 and flag one row per component as ``kept``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    clusters = cluster_by_cosine(embeddings, min_cosine=0.9)
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 8,
) -> DataFrame:
    """Cluster documents by ``text``, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles. Fingerprints match if their Hamming
    distance is at most ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the
    connected component.

    Text shorter than a shingle is treated as one shingle. Null and blank texts get fingerprint
    zero and are matched normally. Long texts are hashed in batches, without truncation. Duplicate
    rows are preserved, rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_simhash(text.as_py(), shingle_words) for text in batch["text"]]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(hashes, pa.int64())
            )

    hashed_docs = (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"),
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        )
        .mapInArrow(fingerprint_texts, "doc_id long, fingerprint long")
        .checkpoint()
    )
    fingerprints = (
        hashed_docs.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .checkpoint()
    )
    components = connected_components(
        find_pigeonring_pairs(fingerprints, max_distance, num_segments)
    )
    component_lookup = (
        fingerprints.join(components, "node", "left")
        .filter((F.col("copies") > 1) | F.col("component_id").isNotNull())
        .select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
        .checkpoint()
    )
    return skew_safe_lookup(
        hashed_docs, component_lookup, "fingerprint", spread_by="doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, shingle_count, SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + i : start + i + SHINGLES_PER_BATCH] for i in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > shingle_count).tobytes(), "little", signed=True
    )


def find_pigeonring_pairs(
    fingerprints: DataFrame, max_distance: int, num_segments: int = 8
) -> DataFrame:
    """Find ``node`` pairs (``left`` < ``right``) within Hamming distance ``max_distance``.

    Expects distinct ``fingerprint`` values. Each is treated as a ring of segments. If two differ in
    at most ``max_distance`` bits, some segment starts a chain whose first k segments differ in at
    most k * max_distance / num_segments bits, for every k (Qin and Xiao, "Pigeonring", 2018).

    These prefix budgets allow only a few patterns of differing segments. Each start position and
    pattern defines an equi-join key made of the chain's remaining segments. Candidates must satisfy
    every prefix budget before all 64 bits are compared. With the defaults a key has 48 bits, which
    limits skew to 65,536 fingerprints per key. The result may contain duplicate pairs.
    """
    if num_segments < 2 or 64 % num_segments or not 0 <= max_distance < num_segments:
        raise ValueError(
            "segments must divide 64, be at least 2 and exceed max_distance"
        )
    segment_bits = 64 // num_segments
    chain = range(num_segments - 1)
    budgets = [(pos + 1) * max_distance // num_segments for pos in chain]
    masks = [
        sum(
            ((1 << segment_bits) - 1) << (segment_bits * pos)
            for pos in chain
            if pos not in differing
        )
        for differing in combinations(chain, budgets[-1])
        if all(
            budgets[pos] > prior_mismatches
            for prior_mismatches, pos in enumerate(differing)
        )
    ]

    rotations = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseOR(
            F.shiftleft("fingerprint", 64 - shift)
        )
        for shift in range(0, 64, segment_bits)
    ]
    chains = (
        fingerprints.select(
            "node", F.posexplode(F.array(*rotations)).alias("start", "ring")
        )
        .select(
            "*", F.posexplode(F.lit(masks).cast("array<long>")).alias("way", "mask")
        )
        .select(
            F.col("ring").bitwiseAND(F.col("mask")).alias("key"),
            (F.col("start") * len(masks) + F.col("way")).alias("chain"),
            "ring",
            "node",
        )
    )
    candidates = chains.withColumnsRenamed({"node": "left", "ring": "left_ring"}).join(
        chains.withColumnsRenamed({"node": "right", "ring": "right_ring"}),
        ["key", "chain"],
    )
    diff_bits = F.col("left_ring").bitwiseXOR(F.col("right_ring"))
    within_budgets = [
        F.bit_count(diff_bits.bitwiseAND((1 << (segment_bits * (pos + 1))) - 1))
        <= budgets[pos]
        for pos in chain
    ]
    return (
        candidates.filter(F.col("left") < F.col("right"))
        .filter(reduce(and_, within_budgets))
        .filter(F.bit_count(diff_bits) <= max_distance)
        .select("left", "right")
    )


def cluster_by_cosine(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    block_width: int = 8,
    cell_rows: int = 16_384,
    tile_rows: int = 65_536,
    budget_factor: float = 1.0,
) -> DataFrame:
    """Cluster rows by ``embedding``, returning ``vec_id``, ``n_links`` and ``component_id``.

    Matching unit vectors lie within a squared distance of 2 - 2 * min_cosine. Vectors are rotated
    to spread that distance evenly, then split into blocks of ``block_width`` coordinates. By the
    pigeonhole principle, at least one block of a matching pair is within its proportional share of
    the distance. Each block is range-joined on a grid with about ``cell_rows`` vectors per cell,
    and each candidate's cosine similarity is verified in double precision. Cells with more than
    ``tile_rows`` vectors are split across tasks. These three sizes affect only the execution plan,
    not the result.

    The grid join shuffles only compact quantized codes. Full vectors are joined back for
    verification only in cells where they have a candidate. Tasks return candidate rows, match
    counts and a spanning forest instead of pairs, so output is linear in the size of a dense
    cluster.

    A ``budget_factor`` of 1 finds every match. Lower values shrink each block's search radius,
    which reduces replication and comparisons at the cost of recall, but never adds false positives.
    In 64 dimensions, 0.7 still gives over 90% recall for pairs right at the threshold.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements.
    Vectors of different dimensions do not match; identical vectors do. Rows are deduplicated by id,
    keeping the greatest vector. Rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < budget_factor <= 1):
        raise ValueError("min_cosine and budget_factor must be above 0 and at most 1")
    ensure_checkpoint_dir(embeddings.sparkSession)
    input_type = embeddings.select("embedding").schema[0].dataType
    is_float = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    vector_type = "array<float>" if is_float else "array<double>"

    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    hashed_vectors = (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.col("embedding").cast(vector_type)).alias("vector"))
        .withColumn(
            "digest",
            F.when(is_valid, F.unhex(F.sha2(F.col("vector").cast("string"), 256))),
        )
        .checkpoint()
    )
    distinct_vectors = (
        hashed_vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("dimensions", F.size("vector"))
        .mapInArrow(
            _encode_vectors,
            f"digest binary, node long, copies long, vector {vector_type}, dimensions int, "
            "code binary",
        )
        .checkpoint()
    )

    budgets = _DistanceBounds(min_cosine, block_width, budget_factor)
    matches = _find_similar_pairs(
        distinct_vectors, budgets, cell_rows, tile_rows
    ).checkpoint()
    forest = matches.select(F.col("node").alias("left"), F.col("root").alias("right"))
    component_lookup = (
        distinct_vectors.select("digest", "node", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(forest), "node", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
        .checkpoint()
    )
    return skew_safe_lookup(
        hashed_vectors.drop("vector"), component_lookup, "digest", spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _find_similar_pairs(
    vectors: DataFrame, budgets: _DistanceBounds, cell_rows: int, tile_rows: int
) -> DataFrame:
    """Run the grid join and return the ``_verify_candidates`` output for every block and cell."""
    halvings = max(0, math.ceil(math.log2(max(vectors.count(), 1) / cell_rows)))
    assign_cells = partial(_assign_grid_cells, budgets=budgets, halvings=halvings)
    cell_keys = ["dimensions", "block", "place"]
    num_tiles = F.coalesce("tiles", F.lit(1))

    def count_rows_per_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in assign_cells(batches):
            _, first_idx, counts = np.unique(
                batch["place"], return_index=True, return_counts=True
            )
            yield batch.select(cell_keys).take(first_idx).append_column(
                "size", pa.array(counts)
            )

    def filter_candidates(rows: pa.Table) -> pa.Table:
        return _filter_candidates(rows, budgets)

    def verify_candidates(rows: pa.Table) -> pa.Table:
        return _verify_candidates(rows, budgets)

    skewed_cells = (
        vectors.select("dimensions", "code")
        .mapInArrow(
            count_rows_per_cell, "dimensions int, block int, place long, size long"
        )
        .groupBy(F.struct(*cell_keys).alias("cell"))
        .agg(F.ceil(F.sum("size") / tile_rows).alias("tiles"))
        .filter(F.col("tiles") > 1)
        .checkpoint()
    )
    cell_schema = (
        "node long, dimensions int, code binary, block int, place long, is_home boolean"
    )
    cell_assignments = (
        vectors.select("node", "dimensions", "code")
        .mapInArrow(assign_cells, cell_schema)
        .withColumn("cell", F.struct(*cell_keys))
    )
    tile_assignments = (
        skew_safe_lookup(cell_assignments, skewed_cells, "cell", spread_by="node")
        .withColumn("tile", F.pmod(F.xxhash64("node"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn(
            "tile_pair",
            F.least("tile", "other") * num_tiles + F.greatest("tile", "other"),
        )
        .withColumn("side", F.signum(F.col("tile") - F.col("other")).cast("byte"))
        .drop("cell", "tiles", "tile", "other")
    )
    return (
        tile_assignments.groupBy(*cell_keys, "tile_pair")
        .applyInArrow(filter_candidates, f"{cell_schema}, tile_pair long, side byte")
        .join(vectors.select("node", "copies", "vector").hint("shuffle_merge"), "node")
        .groupBy(*cell_keys, "tile_pair")
        .applyInArrow(verify_candidates, "node long, links long, root long")
    )


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the input into small batches of vectors with the same number of dimensions."""
    for batch in batches:
        for dimensions in pc.unique(batch["dimensions"]).to_pylist():
            rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
            for start in range(0, len(rows), 1024):
                yield dimensions, rows.slice(start, 1024)


def _vector_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents, out=matrix)


def _code_matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack int16 codes into a float32 matrix with one row per code."""
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    all_codes = pa.ListArray.from_arrays([0, len(codes)], codes)
    buffer = pc.binary_join(all_codes, pa.scalar(b"", codes.type))[0].as_buffer()
    return np.frombuffer(buffer, "<i2").reshape(len(codes), -1).astype(np.float32)


def _encode_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalize, rotate and quantize each vector into a ``code`` column.

    Random sign flips and Hartley transforms avoid materializing a rotation matrix.
    """
    for dimensions, rows in _batch_by_dimension(batches):
        matrix = _vector_matrix(rows["vector"])
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        for signs in np.random.RandomState(ROTATION_SEED).choice(
            [-1.0, 1.0], (3, dimensions)
        ):
            spectrum = np.fft.fft(matrix * signs, norm="ortho")
            matrix = spectrum.real - spectrum.imag
        codes = np.rint(matrix * CODE_LENGTH).astype("<i2")
        yield rows.append_column(
            "code", pa.array([code.tobytes() for code in codes], pa.binary())
        )


def _assign_grid_cells(
    batches: Iterator[pa.RecordBatch], budgets: _DistanceBounds, halvings: int
) -> Iterator[pa.RecordBatch]:
    """For each block, assign rows to their home cell and replicate them to cells within range.

    Cell boundaries are the quantiles of a randomly rotated coordinate. Rows are replicated in only
    one direction between any two cells, so each pair is compared at most once per block.
    """
    for dimensions, batch in _batch_by_dimension(batches):
        codes = _code_matrix(batch["code"])
        distribution = NormalDist(0, CODE_LENGTH / math.sqrt(dimensions))
        for block, (columns, budget) in enumerate(budgets.blocks(dimensions)):
            axes = codes[:, columns].T
            row_idx = np.arange(len(batch))
            sq_dists = np.zeros(len(batch))
            home_cells = cells = np.zeros(len(batch), np.int64)
            for axis, values in enumerate(axes):
                num_bins = 1 << len(range(axis, halvings, len(axes)))
                splits = np.rint(
                    [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
                )
                home_cells = home_cells * num_bins + np.searchsorted(
                    splits, values, "right"
                )
                coords = values[row_idx, None]
                nearest = np.clip(coords, np.r_[-np.inf, splits], np.r_[splits, np.inf])
                sq_dists = sq_dists[:, None] + (coords - nearest) ** 2
                hits, bins = np.nonzero(sq_dists <= budget)
                row_idx = row_idx[hits]
                cells = cells[hits] * num_bins + bins
                sq_dists = sq_dists[hits, bins]
            home_cells = home_cells[row_idx]
            is_home = cells == home_cells
            output_idx = np.flatnonzero(
                is_home | ((cells > home_cells) == ((cells + home_cells) % 2 == 1))
            )
            for chunk in np.array_split(
                output_idx, math.ceil(len(output_idx) * dimensions / VALUES_PER_BATCH)
            ):
                yield (
                    batch.take(row_idx[chunk])
                    .append_column(
                        "block", pa.array(np.full(len(chunk), block, np.int32))
                    )
                    .append_column("place", pa.array(cells[chunk]))
                    .append_column("is_home", pa.array(is_home[chunk]))
                )


def _filter_candidates(rows: pa.Table, budgets: _DistanceBounds) -> pa.Table:
    """Return the rows that appear in at least one candidate pair in this cell."""
    join = _RangeJoin(rows, budgets)
    has_candidate = np.zeros(len(rows), bool)
    for left, right in join.pairs_in_range():
        needs_check = ~(has_candidate[left] & has_candidate[right])
        has_candidate[
            np.concatenate(join.candidates(left[needs_check], right[needs_check]))
        ] = True
    return rows.filter(has_candidate)


def _verify_candidates(rows: pa.Table, budgets: _DistanceBounds) -> pa.Table:
    """Verify the cosine similarity of a cell's candidate pairs in double precision.

    Return each matched node with its match count in this cell, including duplicates, and the root
    of its local connected component.
    """
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    join = _RangeJoin(rows, budgets)
    vectors = _vector_matrix(rows["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for pairs in join.pairs_in_range():
        left, right = join.candidates(*pairs)
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        matched = dot_products / (norms[left] * norms[right]) >= budgets.min_cosine
        left, right = left[matched], right[matched]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        _union_pairs(roots, left, right)
    matched = degrees > 0
    return pa.table(
        {
            "node": nodes[matched],
            "links": degrees[matched],
            "root": nodes[roots[matched]],
        }
    )


class _RangeJoin:
    """Range join over one cell's codes, within a tile (``side`` 0) or between two (-1 and 1)."""

    def __init__(self, rows: pa.Table, budgets: _DistanceBounds) -> None:
        codes = _code_matrix(rows["code"])
        self.block = rows["block"][0].as_py()
        self.whole_budget = budgets.whole(codes.shape[1])
        self.is_home = rows["is_home"].to_numpy()
        self.sides = rows["side"].to_numpy()
        self.blocks = [
            (codes[:, columns].copy(), budget)
            for columns, budget in budgets.blocks(codes.shape[1])
        ]
        self.pairs_at_once = max(1, VALUES_PER_BATCH // codes.shape[1])
        # Reuse buffers: allocating for each matrix product would cost more than computing it.
        self._distances = np.empty(DISTANCES_PER_BATCH, np.float32)
        self._flags = np.empty(DISTANCES_PER_BATCH // 8, np.uint64)

    def pairs_in_range(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs within the block's distance budget.

        Home rows are split into leaves. Each leaf is compared with the subsequent home rows and the
        replicas within range of its bounding box. Replicas are never compared with each other.
        """
        codes, budget = self.blocks[self.block]
        leaves = _split_into_leaves(codes, np.flatnonzero(self.is_home))
        order = np.concatenate([*leaves, np.flatnonzero(~self.is_home)])
        codes, sides = codes[order], self.sides[order]
        # |a - b|^2 = |a|^2 - 2 a.b + |b|^2, written as one matrix product.
        sq_norms = (codes * codes).sum(axis=1, keepdims=True)
        probes = np.hstack([-2 * codes, sq_norms, np.ones_like(sq_norms)]).T
        targets = np.hstack([codes, np.ones_like(sq_norms), sq_norms])
        axes = codes.T.copy()
        delta_buffer = np.empty_like(axes)

        for start, end in pairwise(np.cumsum([0, *map(len, leaves)])):
            box = axes[:, start:end]
            remaining = axes[:, start:]
            deltas = delta_buffer[:, start:]
            remaining.clip(
                box.min(1, keepdims=True), box.max(1, keepdims=True), out=deltas
            )
            deltas -= remaining
            nearby_idx = start + np.flatnonzero(
                np.einsum("ij,ij->j", deltas, deltas) <= budget
            )
            leaf, step = probes[:, start:end].copy(), DISTANCES_PER_BATCH // (
                end - start
            )
            in_range = np.concatenate(
                [
                    offset * (end - start)
                    + self._at_most(
                        targets.take(nearby_idx[offset:][:step], axis=0), leaf, budget
                    )
                    for offset in range(0, len(nearby_idx), step)
                ]
            )
            for offset in range(0, len(in_range), self.pairs_at_once):
                right, left = np.divmod(
                    in_range[offset : offset + self.pairs_at_once], end - start
                )
                left, right = start + left, nearby_idx[right]
                is_valid_pair = (left < right) & (sides[left] == -sides[right])
                yield order[left[is_valid_pair]], order[right[is_valid_pair]]

    def _at_most(
        self, targets: np.ndarray, probes: np.ndarray, budget: int
    ) -> np.ndarray:
        """Return the flat indices where ``targets @ probes`` is at most ``budget``.

        Matches are sparse, so the boolean mask is scanned eight entries at a time as uint64 words.
        """
        size = len(targets) * probes.shape[1]
        distances = self._distances[:size]
        mask_words = self._flags[: math.ceil(size / 8)]
        np.matmul(targets, probes, out=distances.reshape(len(targets), -1))
        mask_words[-1] = 0
        np.less_equal(distances, budget, out=mask_words.view(bool)[:size])
        word_idx = np.flatnonzero(mask_words != 0)
        byte_idx = np.flatnonzero(mask_words[word_idx].view(bool))
        return 8 * word_idx[byte_idx >> 3] + (byte_idx & 7)

    def candidates(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter in-range pairs to those assigned to this block and within the total budget.

        Each pair is assigned to the first block whose budget it satisfies, which prevents
        duplicates across blocks.
        """
        total_distances = np.zeros(len(left), np.float32)
        for block, (codes, budget) in enumerate(self.blocks):
            if len(left) == 0:
                break
            deltas = codes.take(left, axis=0) - codes.take(right, axis=0)
            distances = np.einsum("ij,ij->i", deltas, deltas)
            total_distances += distances
            is_unassigned = (distances > budget) | (block >= self.block)
            valid_idx = np.flatnonzero(
                is_unassigned & (total_distances <= self.whole_budget)
            )
            left = left[valid_idx]
            right = right[valid_idx]
            total_distances = total_distances[valid_idx]
        return left, right


def _split_into_leaves(codes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows on the highest-variance axis into k-d tree leaves of at most ``LEAF_ROWS``."""
    if len(rows) <= LEAF_ROWS:
        return [rows] if len(rows) else []
    axes = codes.take(rows, axis=0).T.copy()
    halves = np.array_split(rows[np.argsort(axes[axes.var(axis=1).argmax()])], 2)
    return [leaf for half in halves for leaf in _split_into_leaves(codes, half)]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so ``roots`` maps every element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest id in its component as ``component_id``.

    ``edges`` has the columns ``left`` and ``right``. Each iteration draws new random ranks, labels
    every node with the lowest-ranked of itself and its neighbours, and contracts nodes that share a
    label. This shrinks any graph by a constant factor in expectation (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The final labels are then propagated back to
    the original nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Reduce the partition count as the graph shrinks, to limit tasks and checkpoint files.
    label_history = []
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        edges = (
            edges.filter(F.col("left") != F.col("right"))
            .select(
                F.least("left", "right").alias("left"),
                F.greatest("left", "right").alias("right"),
            )
            .distinct()
            .coalesce(num_partitions)
            .checkpoint()
        )
        num_partitions = math.ceil(edges.count() / EDGES_PER_TASK)
        if num_partitions == 0:
            break
        edges = edges.coalesce(num_partitions)
        seed = F.lit(len(label_history))
        node_rank = F.xxhash64(seed, "node")
        neighbour_rank = F.xxhash64(seed, "other")
        label = F.when(neighbour_rank < node_rank, F.col("other")).otherwise(
            F.col("node")
        )
        labels = (
            edges.toDF("node", "other")
            .unionByName(edges.toDF("other", "node"))
            .groupBy("node")
            .agg(F.min_by("other", neighbour_rank).alias("other"))
            .select("node", label.alias("name"))
            .coalesce(num_partitions)
            .checkpoint()
        )
        label_history.append((labels, num_partitions))
        edges = skew_safe_lookup(
            edges, labels.toDF("left", "new_left"), "left", "right"
        )
        edges = skew_safe_lookup(
            edges, labels.toDF("right", "new_right"), "right", "left"
        )
        edges = edges.select(
            F.col("new_left").alias("left"), F.col("new_right").alias("right")
        )
    if not label_history:
        return edges.toDF("node", "component_id").limit(0)

    final_labels, num_partitions = label_history.pop()
    for labels, num_partitions in reversed(label_history):
        final_labels = (
            skew_safe_lookup(
                labels, final_labels.toDF("name", "final"), "name", spread_by="node"
            )
            .select("node", F.coalesce("final", "name").alias("name"))
            .coalesce(num_partitions)
            .checkpoint()
        )
    component_ids = final_labels.groupBy("name").agg(
        F.min("node").alias("component_id")
    )
    component_ids = component_ids.coalesce(num_partitions).checkpoint()
    return skew_safe_lookup(final_labels, component_ids, "name", spread_by="node").drop(
        "name"
    )
