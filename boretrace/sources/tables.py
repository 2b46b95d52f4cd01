"""Upserts and deletes for partitioned Parquet tables, which Spark can only append to or overwrite.

Tables remain plain Parquet that any reader can open. New rows are appended, and only partitions
with deleted or replaced rows are rewritten. An update that is repeated, or retried after an
interruption, writes only what is still missing. As with all plain Parquet, a table supports one
writer at a time, and Spark does not replace a rewritten partition atomically.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from boretrace.sources.storage import (
    ensure_checkpoint_dir,
    get_file_type,
    qualify_path,
    resolve_filesystem,
)

# A ``shelf`` partition covers 2 ** ID_PARTITION_BITS consecutive ids. Ids increase over time, so
# updates touch few partitions. Partition numbers wrap around, which bounds the directory count even
# for sparse ids.
ID_PARTITION_BITS = 10
NUM_ID_PARTITIONS = 65_536

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Use a broadcast join for up to this many changed keys, and a shuffle join above that.
MAX_BROADCAST_KEYS = 100_000
TARGET_FILE_BYTES = 128 * 2**20


def id_partition(id_col: Column | str) -> Column:
    """Return the ``shelf`` partition of a run or launch id, for tables looked up by id."""
    return (
        F.pmod(F.shiftright(id_col, ID_PARTITION_BITS), NUM_ID_PARTITIONS)
        .cast("int")
        .alias("shelf")
    )


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit row hashes, with null flags since Spark's hash skips nulls."""
    values = [expr for name in columns for expr in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def content_digest(hashes: Sequence[Column]) -> Column:
    """Aggregate a group's ``row_hashes`` into an order-independent digest of 64 hex digits.

    The hashes are summed as 32-bit halves to avoid overflow. Summing allows map-side aggregation,
    however large the group. The digest is for change detection and is not tamper-proof.
    """
    halves = [
        F.shiftright(part, 32) for x in hashes for part in (x, F.shiftleft(x, 32))
    ]
    return F.sha2(F.concat_ws(",", F.count("*"), *map(F.sum, halves)), 256)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that it triggers no job."""
    return spark.createDataFrame([], schema).limit(0)


def read_partitions(partitions: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Read the partitions identified by the rows of ``partitions``, without listing any others.

    Partition columns must hold numbers or dates. A table that does not exist yet reads as empty.
    """
    return read_partition_dirs(
        partitions.sparkSession, path, _find_partition_dirs(partitions, path), schema
    )


def read_partition_dirs(
    spark: SparkSession, table: str, names: Collection[str], schema: StructType
) -> DataFrame:
    """Read the named partition directories of a table, skipping any that do not exist."""
    table = qualify_path(spark, table)
    paths = [f"{table}/{name}" for name in existing_folders(spark, table, names)]
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table)
        .parquet(*paths)
        .select(schema.names)
    )


def existing_folders(
    spark: SparkSession, table: str, names: Collection[str]
) -> list[str]:
    """Return the partition directories in ``names`` that exist in the table."""
    file_system, base = resolve_filesystem(qualify_path(spark, table))
    entries = file_system.get_file_info([f"{base}/{name}" for name in names])
    return [
        name for name, entry in zip(names, entries) if entry.type == FileType.Directory
    ]


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows, rebalanced so that a small partition gets one file and a large one many tasks."""
    _write_partitions(df.hint("rebalance", *partition_by), path, partition_by, "append")


def upsert(
    df: DataFrame, keys: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Replace the stored rows that match ``keys`` with ``df``, leaving other rows unchanged.

    ``keys`` holds the key columns and the partitions to search. Keys with no rows in ``df`` are
    deleted. Old and new rows are compared by one digest per key, so a no-op merge shuffles one row
    per key and writes nothing.
    """
    spark = df.sparkSession
    partition_dirs = _find_partition_dirs(keys.select(*partition_by), path)
    if not partition_dirs:
        append_rows(df, path, partition_by)
        return

    ensure_checkpoint_dir(spark)
    key = F.struct(*[name for name in keys.columns if name not in partition_by])
    partition_path = _partition_path(partition_by)
    digest = content_digest(row_hashes(df.columns))

    def compute_digests(table: DataFrame, alias: str) -> DataFrame:
        digests = table.groupBy(*keys.columns).agg(digest.alias(alias))
        return digests.select(key.alias("_key"), partition_path.alias("_place"), alias)

    changes = (
        compute_digests(
            read_partition_dirs(spark, path, partition_dirs, df.schema), "_old"
        )
        .join(keys.select(key.alias("_key")), "_key", "left_semi")
        .join(compute_digests(df, "_new"), ["_key", "_place"], "full")
        .where(~F.col("_old").eqNullSafe(F.col("_new")))
        .checkpoint()
    )
    summary = changes.groupBy("_place").agg(F.count("_old"), F.count("_new")).collect()
    if (
        sum(old_count + new_count for _, old_count, new_count in summary)
        <= MAX_BROADCAST_KEYS
    ):
        changes = F.broadcast(changes)
    join_cond = (key == F.col("_key")) & (partition_path == F.col("_place"))
    deletes = changes.where(F.col("_old").isNotNull())
    if summary:
        inserts = df.join(changes, join_cond, "left_semi").checkpoint()
        _apply_changes(
            path,
            partition_by,
            summary,
            inserts,
            lambda x: x.join(deletes, join_cond, "anti"),
        )


def replace_rows(
    old_df: DataFrame, new_df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Replace ``old_df``, a small set of rows read from the table, with ``new_df``.

    Rows present in both are left in place. To replace whole runs or launches, use ``upsert``.
    """
    ensure_checkpoint_dir(new_df.sparkSession)
    if old_df.isEmpty():
        append_rows(new_df, path, partition_by)
        return

    # For each distinct row, compute the net number of copies to insert or delete.
    columns, delta = new_df.columns, F.col("_gain")
    changes = (
        old_df.select(*columns, F.lit(-1).alias("_gain"))
        .unionByName(new_df.withColumn("_gain", F.lit(1)))
        .groupBy(columns)
        .agg(F.sum(delta).cast("int").alias("_gain"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.abs(delta))))
        .checkpoint()
    )
    deletes = changes.where(delta < 0).select(columns)
    inserts = changes.where(delta > 0).select(columns)
    summary = changes.groupBy(_partition_path(partition_by)).agg(
        F.min(delta) < 0, F.max(delta) > 0
    )
    _apply_changes(
        path, partition_by, summary.collect(), inserts, lambda df: df.exceptAll(deletes)
    )


def drop_keys(
    moved_df: DataFrame, keys: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Delete the rows that match ``keys`` from the partitions that ``moved_df`` was read from.

    An emptied partition is left with no files, so the table must be read with an explicit schema.
    """

    def apply_deletes(df: DataFrame) -> DataFrame:
        return df.join(keys, keys.columns, "left_anti")

    summary = [
        (name, True, False)
        for name in _find_partition_dirs(moved_df.select(*partition_by), path)
    ]
    _apply_changes(
        path,
        partition_by,
        summary,
        moved_df.limit(0),
        apply_deletes,
        keeps_schema=False,
    )


def compact(
    spark: SparkSession,
    path: str,
    names: Collection[str],
    partition_by: Sequence[str],
    max_extra_files: int = 1,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact small files in the partitions at or under the named directories of a table.

    A partition is rewritten into files of about ``target_bytes`` once its file count exceeds twice
    the number its size requires, plus ``max_extra_files``. The amortised cost is thus about one
    rewritten file per appended file, regardless of partition size.
    """
    table = qualify_path(spark, path)
    files = defaultdict(list)
    file_system, base = resolve_filesystem(table)
    for name in names:
        selector = FileSelector(f"{base}/{name}", allow_not_found=True, recursive=True)
        for entry in file_system.get_file_info(selector):
            *levels, file_name = entry.path.removeprefix(f"{base}/").split("/")
            if len(levels) == len(partition_by) and file_name.endswith(".parquet"):
                files["/".join(levels)].append(entry)
    target_counts = {
        name: sum(entry.size for entry in files[name]) / target_bytes for name in files
    }
    fragmented = [
        name
        for name in files
        if len(files[name]) > 2 * math.ceil(target_counts[name]) + max_extra_files
    ]
    if not fragmented:
        return

    file_schema = pq.read_schema(files[fragmented[0]][0].path, filesystem=file_system)
    schema = from_arrow_schema(file_schema, prefer_timestamp_ntz=True)
    for name in partition_by:
        schema.add(name, "string")
    repartitioned = read_partition_dirs(
        spark, table, fragmented, schema
    ).repartitionByRange(
        math.ceil(sum(map(target_counts.get, fragmented))),
        *partition_by,
        *file_schema.names[:3],
    )
    _write_partitions(repartitioned, path, partition_by, "overwrite")


def _apply_changes(
    path: str,
    partition_by: Sequence[str],
    summary: Sequence[tuple[str, int, int]],
    inserts: DataFrame,
    apply_deletes: Callable[[DataFrame], DataFrame],
    keeps_schema: bool = True,
) -> None:
    """Write ``inserts``, and rewrite the partitions that have deletes using ``apply_deletes``.

    ``summary`` holds ``(directory, has_deletes, has_inserts)`` for each affected partition.
    """
    partition_path = _partition_path(partition_by)
    delete_dirs = {name for name, has_deletes, _ in summary if has_deletes}
    insert_dirs = {name for name, _, has_inserts in summary if has_inserts}
    if delete_dirs:
        retained = apply_deletes(
            read_partition_dirs(inserts.sparkSession, path, delete_dirs, inserts.schema)
        )
        if empty_dirs := delete_dirs - insert_dirs:
            empty_dirs -= {
                name for (name,) in retained.select(partition_path).distinct().collect()
            }
        if delete_dirs - empty_dirs:
            merged = inserts.where(partition_path.isin(delete_dirs)).unionByName(
                retained
            )
            _write_partitions(
                merged.hint("rebalance", *partition_by), path, partition_by, "overwrite"
            )
        # Dynamic partition overwrite skips partitions that end up empty.
        # Writing an empty DataFrame leaves a schema-only file, unless the write is partitioned.
        writer = inserts.limit(0).write.partitionBy(*partition_by)
        if keeps_schema:
            writer = inserts.limit(0).drop(*partition_by).write
        for name in empty_dirs:
            writer.mode("overwrite").parquet(f"{path}/{name}")
    if insert_dirs - delete_dirs:
        append_rows(
            inserts.where(~partition_path.isin(delete_dirs)), path, partition_by
        )


def _write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Append rows, or overwrite their partitions. Files are sorted by the first three columns."""
    (
        df.sortWithinPartitions(*partition_by, *df.columns[:3])
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _partition_path(partition_by: Sequence[str]) -> Column:
    """Return a row's partition directory, relative to the table root."""
    levels = [
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
        )
        for name in partition_by
    ]
    return F.concat_ws("/", *levels)


def _find_partition_dirs(partitions: DataFrame, table: str) -> list[str]:
    """Return the existing directories for the partition values in ``partitions``."""
    spark = partitions.sparkSession
    if get_file_type(spark, table) != FileType.Directory:
        return []
    names = [
        name
        for (name,) in partitions.distinct()
        .select(_partition_path(partitions.columns))
        .collect()
    ]
    return existing_folders(spark, table, names)
