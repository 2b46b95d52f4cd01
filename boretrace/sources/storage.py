"""Shared storage helpers: the checkpoint directory, and writing files with exact names and bytes.

Spark's built-in writers generate their own file names. Run files must keep the loggers' names, so
tasks write them through Arrow file systems; Spark and Arrow resolve a qualified path the same way.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_ARROW_SCHEMES = {"s3a": "s3"}
_COPY_BUFFER_BYTES = 1 << 20


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure ``checkpoint()`` to use ``spark.checkpoint.dir``, and return that directory.

    A local session falls back to a temporary directory. A cluster must set it explicitly, since
    there is no way to infer which storage all of its nodes share.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="boretrace-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_shared_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique qualified path under ``spark.checkpoint.dir``."""
    name = f"{prefix}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"
    return qualify_path(spark, f"{ensure_checkpoint_dir(spark)}/{name}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, resolved against the cluster's default file system."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", str(path))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the path within that file system."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


def get_file_type(spark: SparkSession, path: str) -> fs.FileType:
    """Return whether ``path`` is a file, a directory or missing."""
    file_system, fs_path = resolve_filesystem(qualify_path(spark, path))
    return file_system.get_file_info(fs_path).type


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return its qualified path.

    Given an explicit schema, Spark reads an empty directory as an empty table.
    """
    path = qualify_path(spark, path)
    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(fs_path)
    return path


def with_file_sizes(files: DataFrame, root: str) -> DataFrame:
    """Add the ``size`` of the file at each ``path`` under ``root``, or null if it is missing."""
    root = qualify_path(files.sparkSession, root)

    def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_filesystem(root)
        for batch in batches:
            entries = file_system.get_file_info(
                [f"{base}/{x}" for x in batch["path"].to_pylist()]
            )
            yield batch.append_column(
                "size", pa.array([x.size for x in entries], pa.int64())
            )

    return files.mapInArrow(add_sizes, f"{files.schema.toDDL()}, size long")


def write_named_files(parts: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to its ``path`` under ``root``. Returns each ``path`` and ``size``.

    Consecutive rows with the same path are the parts of one file, and ``is_last`` marks the final
    one. Missing directories are created. A file is written under a hidden temporary name and
    renamed only after its last part, since a failing task is indistinguishable here from the end
    of the input. Files therefore appear atomically, and failed or repeated tasks are safe.

    If a file's first part sets ``kept_bytes``, the parts are written after that many bytes of the
    existing file. This is done in place on a mounted file system, and via a new copy elsewhere.
    """
    ensure_checkpoint_dir(parts.sparkSession)
    root = ensure_dir(parts.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_filesystem(root)
        rows = (row for batch in batches for row in zip(*batch.columns))
        written = (
            {
                "path": f"{root}/{path}",
                "size": _write_file(file_system, f"{base}/{path}", group),
            }
            for path, group in groupby(rows, key=itemgetter(0))
        )
        while files := list(islice(written, 1024)):
            yield pa.RecordBatch.from_pylist(files)

    parts = parts.select("path", "kept_bytes", "content", "is_last")
    return parts.mapInArrow(write_partition, "path string, size long").checkpoint()


def _write_file(file_system: fs.FileSystem, target: str, parts: Iterator[tuple]) -> int:
    """Write the parts of a single file for ``write_named_files``, and return its size."""
    first_part = next(parts)
    kept_bytes = first_part[1].as_py() or 0
    parent_dir = target.rpartition("/")[0]
    in_place = kept_bytes and isinstance(file_system, fs.LocalFileSystem)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(parent_dir)
    with (
        open(target, "r+b") if in_place else file_system.open_output_stream(temp_path)
    ) as stream:
        if in_place:
            stream.seek(kept_bytes)
        elif kept_bytes:
            with file_system.open_input_file(target) as existing:
                for start in range(0, kept_bytes, _COPY_BUFFER_BYTES):
                    stream.write(
                        existing.read(min(_COPY_BUFFER_BYTES, kept_bytes - start))
                    )
        for _, _, content, is_last in chain([first_part], parts):
            stream.write(content.as_buffer())
        size = stream.tell()
        if is_last.as_py() and in_place:
            stream.truncate()
    if is_last.as_py() and not in_place:
        file_system.move(temp_path, target)
    return size
