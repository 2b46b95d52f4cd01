"""Merkle manifests: one root digest for a whole table, and a short inclusion proof for each row.

Each row is a leaf. The leaves of a group, such as a language, form a tree rooted at the group's
*subroot*, and the subroots form a top-level tree under the *root*. A node is the SHA-256 of its
children's digests, all encoded as lowercase hex. A manifest is a folder of four Parquet tables:

    leaves    each row's tree, rank within that tree, doc_id and digest
    subroots  each group's rank and subroot
    pages     the internal nodes, as records mapping a digest to its children
    head      the root and the tree layout metadata; written last

Nodes are content-addressed, so identical subtrees are stored once. A *page* holds the records of
several levels, keyed by the digest of their top node, and a *tier* is all pages at one height.
Building or traversing a tier takes one shuffle or join, and each is far smaller than the one below.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.llm.bounds import salted_join
from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.sources.storage import ensure_checkpoint_dir

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A group's tree is named "=" plus its label, or "" for a null label. This preserves sort order.
TOP_TREE = "top"

_NODE_SCHEMA = "tree string, rank long, width long, digest string"
_PAGE_SCHEMA = (
    "digest string, spans array<long>, records map<string, array<string>>, tier int"
)
# For each level, the concatenated sibling digests to the left and to the right of the path.
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """A stored manifest. The first ``group_tiers`` of its ``tiers`` are below the subroots."""

    root: str | None
    fields: list[str]
    fan_out: int
    page_levels: int
    group_tiers: int
    tiers: int
    leaves: DataFrame
    subroots: DataFrame
    pages: DataFrame


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if it is null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(x).cast("string"), F.lit(":"), x) for x in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def write_manifest(
    documents: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    fan_out: int = 2,
    page_levels: int = 6,
) -> Manifest:
    """Build a manifest of the documents' ``fields`` and write it to a new folder.

    Leaves are sorted by ``doc_id`` within each group, and groups by their label's bytes, both
    ascending with nulls first. Each chunk of ``fan_out`` nodes, including a partial last chunk,
    gets a parent until one node remains. A single leaf is its own subroot. ``page_levels`` affects
    the query plan but not the digests.

    Every row becomes a leaf, including duplicates, and ties on ``doc_id`` are broken by digest.
    Null and empty texts hash differently, and texts are never truncated. Other columns are
    ignored. An empty table has a null root. No single task has to process an entire group.
    """
    if fan_out < 2 or page_levels < 1:
        raise ValueError("fan_out must be at least 2, and page_levels at least 1")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)

    def write_ranked_nodes(
        nodes: DataFrame, order_col: str, split: Column | None, table: str
    ) -> DataFrame:
        ranked = with_window_columns(
            nodes,
            partition_by=["tree"],
            order_by=[order_col, "digest"],
            split=split,
            running_sum={"rank": F.lit(1)},
            overall={"width": F.count("*")},
        )
        ranked.withColumn("rank", F.col("rank") - 1).write.parquet(f"{folder}/{table}")
        return spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/{table}")

    tree = F.coalesce(F.concat(F.lit("="), F.col(group_by).cast("string")), F.lit(""))
    hashed = documents.select(
        tree.alias("tree"),
        F.col("doc_id").cast("long"),
        leaf_digest(fields).alias("digest"),
    )
    leaves = write_ranked_nodes(hashed.checkpoint(), "doc_id", F.lit(True), "leaves")
    group_tiers = _build_tiers(leaves, fan_out, page_levels)
    group_roots = group_tiers[-1].select(
        F.col("tree").alias("group"), F.lit(TOP_TREE).alias("tree"), "digest"
    )
    subroots = write_ranked_nodes(
        group_roots, "group", detect_oversized_groups(group_roots, ["tree"]), "subroots"
    )
    tiers = group_tiers + _build_tiers(subroots, fan_out, page_levels)

    numbered_tiers = [
        pages.withColumn("tier", F.lit(tier)) for tier, pages in enumerate(tiers)
    ]
    (
        reduce(DataFrame.unionByName, numbered_tiers)
        .select("tier", "digest", "spans", "records")
        .dropDuplicates(["tier", "digest"])
        .write.partitionBy("tier")
        .parquet(f"{folder}/pages", compression="zstd")
    )
    metadata = {
        "fields": list(fields),
        "fan_out": fan_out,
        "page_levels": page_levels,
        "group_tiers": len(group_tiers),
        "tiers": len(tiers),
    }
    root = tiers[-1].agg(F.max("digest").alias("root"))
    root.withColumns({name: F.lit(metadata[name]) for name in metadata}).write.parquet(
        f"{folder}/head"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read a complete manifest written by ``write_manifest``."""
    return Manifest(
        **spark.read.parquet(f"{folder}/head").first().asDict(),
        leaves=spark.read.schema(f"{_NODE_SCHEMA}, doc_id long").parquet(
            f"{folder}/leaves"
        ),
        subroots=spark.read.schema(f"{_NODE_SCHEMA}, `group` string").parquet(
            f"{folder}/subroots"
        ),
        pages=spark.read.schema(_PAGE_SCHEMA).parquet(f"{folder}/pages"),
    )


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check whether each document is included, unmodified, in the manifest.

    Each row is matched to a leaf by digest, falling back to the first leaf with its ``doc_id``.
    Returns ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``; the proof's
    digest ``proof_sha256``; the ``folded_root`` recomputed from the row and the proof; and
    ``verified``, which is true if the recomputed root equals the manifest's root.

    Duplicate rows are checked once and counted in ``copies``. A row with no matching leaf, because
    its id is unknown or null, has no proof and fails verification. Other columns are ignored, and
    empty input returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    row_digest = leaf_digest(manifest.fields).alias("claim")
    digest_counts = documents.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), row_digest
    ).agg(F.count("*").alias("copies"))
    leaves = manifest.leaves
    first_position = F.min(F.struct("tree", "rank"))
    by_digest = leaves.groupBy(F.col("digest").alias("claim")).agg(
        first_position.alias("own")
    )
    by_id = leaves.groupBy("doc_id").agg(first_position.alias("namesake"))
    digest_matches = digest_counts.join(by_digest, "claim", "left").checkpoint()
    leaf_positions = (
        salted_join(digest_matches, by_id, "doc_id", spread_by="claim")
        .withColumn("place", F.coalesce("own", "namesake"))
        .select("doc_id", "claim", "copies", "place.*")
        .checkpoint()
    )

    has_leaf = F.col("rank").isNotNull()
    proofs = build_inclusion_proofs(manifest, leaf_positions.filter(has_leaf))
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return (
        proofs.unionByName(leaf_positions.filter(~has_leaf), allowMissingColumns=True)
        .select(
            "doc_id",
            "copies",
            "leaf",
            "subroot",
            F.lit(manifest.root).cast("string").alias("root"),
            "proof",
            F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
            compute_root_from_proof(F.col("claim"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
    )


def build_inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``leaf``, ``subroot`` and ``proof`` for each leaf requested by ``tree`` and ``rank``.

    Traversal starts at the root. Each base-``fan_out`` digit of the group's rank, then of the
    leaf's rank, selects a child, and its siblings are collected. Reversing that path gives the
    leaf-to-root proof. ``requests`` is read once per tier, so checkpoint it first.
    """
    tiers = [
        manifest.pages.filter(F.col("tier") == tier).drop("tier")
        for tier in range(manifest.tiers)
    ]
    root = requests.sparkSession.range(1, numPartitions=1).select(
        F.lit(TOP_TREE).alias("tree"),
        F.lit(manifest.root).cast("string").alias("digest"),
        F.array().cast(_PROOF_SCHEMA).alias("path"),
    )
    requested_groups = requests.select(F.col("tree").alias("group")).distinct()
    group_requests = manifest.subroots.select("group", "tree", "rank").join(
        requested_groups, "group"
    )
    subroots = _traverse_tiers(
        manifest, tiers[manifest.group_tiers :], root, group_requests
    ).select(F.col("group").alias("tree"), "digest", "path")
    leaf_requests = requests.select("tree", "rank", F.struct("*").alias("given"))
    return _traverse_tiers(
        manifest, tiers[: manifest.group_tiers], subroots, leaf_requests
    ).select(
        "given.*",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.reverse("path").alias("proof"),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, without reading the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _build_tiers(nodes: DataFrame, fan_out: int, page_levels: int) -> list[DataFrame]:
    """Build tiers of pages bottom-up from ranked nodes, until each tree has a single page.

    A page's ``spans`` list, for each level from the top, how many of its bottom-level nodes one
    child covers. A tree already reduced to its root passes through a tier as a page with no levels.
    """
    page_size, tiers = fan_out**page_levels, []
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    all_spans = F.lit([fan_out**level for level in reversed(range(page_levels))])

    def chunk_layer(layer: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(layer), F.lit(fan_out))
        return F.transform(starts, lambda start: F.slice(layer, start, fan_out))

    def add_layer(layers: Column, _: Column) -> Column:
        parents = F.transform(
            chunk_layer(layers[0]), lambda chunk: F.sha2(F.array_join(chunk, ""), 256)
        )
        return F.concat(F.array(parents), layers)

    def build_records(layer: Column, depth: Column) -> Column:
        return F.zip_with(
            F.get("layers", depth),
            chunk_layer(layer),
            lambda parent, chunk: F.struct(parent, chunk),
        )

    while not tiers or page_size ** len(tiers) < max_width:
        spans = F.filter(
            all_spans.cast("array<long>"), lambda span: span < F.col("width")
        )
        all_records = F.flatten(
            F.transform(F.slice("layers", 2, page_levels), build_records)
        )
        nodes = (
            nodes.groupBy(
                "tree", "width", _integer_divide(F.col("rank"), page_size).alias("page")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("rank", "digest")))[
                    "digest"
                ].alias("lowest")
            )
            .withColumn("spans", spans)
            .withColumn("layers", F.aggregate("spans", F.array("lowest"), add_layer))
            .select(
                "tree",
                F.col("page").alias("rank"),
                _integer_divide(F.col("width") + page_size - 1, page_size).alias(
                    "width"
                ),
                F.col("layers")[0][0].alias("digest"),
                "spans",
                F.map_from_entries(F.array_distinct(all_records)).alias("records"),
            )
            .checkpoint()
        )
        tiers.append(nodes)
    return tiers


def _traverse_tiers(
    manifest: Manifest,
    tiers: Sequence[DataFrame],
    roots: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Add to each request the ``digest`` at its rank, the ``path`` to it, and its root as ``top``.

    ``roots`` holds each tree's root ``digest`` and the ``path`` to it. Requests are deduplicated
    to one row while their ranks share a prefix, so the root does not become a hot join key.
    """
    fan_out = manifest.fan_out
    page_size = manifest.fan_out**manifest.page_levels

    def descend_level(node: Column, span: Column) -> Column:
        children = F.element_at("records", node["digest"])
        child_index = (_integer_divide(F.col("rank"), span) % fan_out).cast("int")
        siblings = F.struct(
            F.array_join(F.slice(children, 1, child_index), "").alias("left"),
            F.array_join(F.slice(children, child_index + 2, fan_out), "").alias(
                "right"
            ),
        )
        path = F.concat(node["path"], F.array(siblings))
        return F.struct(
            F.get(children, child_index).alias("digest"), path.alias("path")
        )

    frontier = roots.withColumns(
        {"top": F.col("digest"), "rank": F.lit(0).cast("long")}
    )
    for tier, pages in reversed(list(enumerate(tiers))):
        ancestors = requests.select(
            "tree", _integer_divide(F.col("rank"), page_size**tier).alias("rank")
        )
        targets = ancestors.distinct() if tier else requests
        page_roots = frontier.select(
            "tree", F.col("rank").alias("page"), "top", "digest", "path"
        )
        # Salt the join: heavily duplicated rows produce many identical pages, skewing the key.
        joined_pages = salted_join(
            page_roots.checkpoint(), pages, "digest", spread_by="page"
        )
        frontier = (
            targets.withColumn("page", _integer_divide(F.col("rank"), page_size))
            .join(joined_pages, ["tree", "page"])
            .withColumn(
                "at", F.aggregate("spans", F.struct("digest", "path"), descend_level)
            )
            .select(*targets.columns, "top", "at.*")
        )
    return frontier


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for any long."""
    return F.call_function("div", dividend, F.lit(divisor))
