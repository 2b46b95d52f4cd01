"""The ``run_files`` Spark data source, for batch and streaming reads of run files on disk.

A batch read returns the numbered lines of all ``.csv`` files under a directory. Filters on
``folder`` and ``file_name`` prune the file listing, and a filter on ``layout`` skips non-matching
files after reading their headers. A streaming read tails files that are still growing: its offset
is the number of bytes consumed from each file.

Tasks split files into lines, and ``run_files.parse_lines`` parses those into cells in the JVM. A
line belongs to the byte range that contains its LF. As with Spark's built-in file sources, the
driver lists the files; if the listing does not fit on the driver, use ``run_files.load_folders``.
"""

import json
import math
import os
import re
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boretrace.sources.run_files import ENCODING, HEADERS, PART_BYTES
from boretrace.sources.storage import qualify_path, resolve_filesystem

# ``path`` and ``folder`` are relative to the source's root directory.
_FILE_SCHEMA = "path string, folder string, file_name string, layout string"
# The header is row 0, and is the only row returned for a file with an unknown layout. Only a file's
# last line can lack a line terminator, in which case ``is_finished`` is false.
LINES_SCHEMA = (
    f"{_FILE_SCHEMA}, row_no long, start_byte long, line string, is_finished boolean"
)
# The complete lines in each split (``part``) of a file's new bytes, numbered from 0 per split. Each
# split ends with a summary row whose ``line`` is null. It holds the line count, the offset of any
# partial line, whether the file is read from the start, and the reason if the file is unreadable.
STREAM_LINES_SCHEMA = (
    f"{_FILE_SCHEMA}, part long, line_no long, start_byte long, line string, starts_over boolean,"
    " reason string"
)

# Cap the splits per file in a batch read, since each split has to count all preceding lines.
MAX_PARTS = 16
# A change is treated as an append if this many bytes before the previous EOF are unchanged.
TAIL_CHECKSUM_BYTES = 4096

_LAYOUT_BY_HEADER = {header: layout for layout, header in HEADERS.items()}
_BLANK_LINES = re.compile(rb"\A(?:\r?\n)*")
_TEMP_FILE_PATTERN = re.compile(r"\..*\.tmp")
_PROBE_BYTES = 4096


def read_run_lines(
    spark: SparkSession,
    root: str,
    where: Column | str = "true",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the run files under ``root`` as ``LINES_SCHEMA`` rows, pushing down ``where``.

    Spark retains the last filters pushed into a Python source and also applies them to other uses
    of the same DataFrame. A generator expression therefore blocks pushdown of later filters.
    """
    options = _register_source(spark, part_bytes)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    lines = (
        spark.read.format("run_files")
        .options(**options)
        .load(qualify_path(spark, root))
    )
    return lines.where(where).select(F.inline(F.array(F.struct("*"))))


def stream_run_lines(
    spark: SparkSession,
    root: str,
    folders: Collection[str] | None = None,
    layouts: Collection[str] | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Stream new lines from the files under ``root`` as ``STREAM_LINES_SCHEMA`` rows.

    A file is reread from the start if it shrinks, changes without growing, or differs just before
    its previous EOF. If ``folders`` is given, only files directly in those folders are read. If
    ``layouts`` is given, files with other layouts yield no lines.
    """
    options = _register_source(spark, part_bytes)
    for column, allowed_values in (("folder", folders), ("layout", layouts)):
        if allowed_values is not None:
            options[column] = json.dumps(list(allowed_values))
    reader = spark.readStream.format("run_files").schema(STREAM_LINES_SCHEMA)
    return reader.options(**options).load(qualify_path(spark, root))


class RunFileSource(DataSource):
    """Python data source for run files.

    Options: ``partBytes``, ``minPartitions``, and JSON lists for ``folder`` and ``layout``.
    """

    @classmethod
    def name(cls) -> str:
        return "run_files"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchLineReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamLineReader(self.options, schema)


class _FileSplit(NamedTuple):
    """A byte range within the first ``size`` bytes of a file.

    ``seam`` is the expected checksum of the bytes just before ``start``.
    """

    path: str
    start: int
    end: int
    size: int
    seam: int | None = None


class _RunFile(NamedTuple):
    """A view of the first ``size`` bytes of an open file. Bytes appended later are ignored."""

    stream: pa.NativeFile
    size: int

    def read(self, start: int, end: int) -> bytes:
        """Read a byte range, clamped to the file bounds."""
        start = max(start, 0)
        return self.stream.read_at(min(end, self.size) - start, start)

    def header(self) -> str:
        """Return the first non-empty line, truncated if it is very long."""
        data = b""
        for offset in range(0, self.size, _PROBE_BYTES):
            data = _BLANK_LINES.sub(
                b"", data + self.read(offset, offset + _PROBE_BYTES)
            )
            if b"\n" in data or len(data) > _PROBE_BYTES:
                break
        return data.partition(b"\n")[0].removesuffix(b"\r").decode(ENCODING)

    def seam(self, end: int) -> int:
        """Return the CRC32 of the last ``TAIL_CHECKSUM_BYTES`` bytes before ``end``."""
        return zlib.crc32(self.read(end - TAIL_CHECKSUM_BYTES, end))

    def line_start(self, offset: int) -> int:
        """Return the position just after the last LF before ``offset``, or 0 if there is none."""
        for end in range(offset, 0, -_PROBE_BYTES):
            data = self.read(end - _PROBE_BYTES, end)
            if b"\n" in data:
                return max(end - _PROBE_BYTES, 0) + data.rindex(b"\n") + 1
        return 0

    def lines(self, start: int, end: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the start offsets and text of the non-empty lines whose LF is in a byte range."""
        base_offset = self.line_start(start)
        remainder = b""
        for offset in range(base_offset, end, PART_BYTES):
            data = remainder + self.read(offset, min(offset + PART_BYTES, end))
            complete_bytes = data.rfind(b"\n") + 1
            data, remainder = data[:complete_bytes], data[complete_bytes:]
            if complete_bytes:
                starts = np.r_[
                    0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
                ]
                text = data.replace(b"\r\n", b"\n").decode(ENCODING)
                lines = pc.split_pattern(pa.array([text]), "\n").values
                is_non_empty = pc.binary_length(lines).to_numpy() > 0
                yield base_offset + starts[is_non_empty], lines.filter(is_non_empty)
                base_offset += complete_bytes

    def unfinished_line(self) -> tuple[int, str]:
        """Return the start offset and text of the partial line after the last LF."""
        start = self.line_start(self.size)
        return start, self.read(start, self.size).removesuffix(b"\r").decode(ENCODING)


class _BaseReader:
    """File filtering, partition planning and record batch construction shared by both readers."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        root = options["path"].rstrip("/")
        self.root = (
            root if re.match(r"[\w+.-]+:/", root) else f"file:{os.path.abspath(root)}"
        )
        self.part_bytes = int(options.get("partBytes", PART_BYTES))
        self.least_partitions = int(options.get("minPartitions", 1))
        self.chosen = {
            x: set(json.loads(options[x])) for x in ("folder", "layout") if x in options
        }
        self.schema = to_arrow_schema(schema)

    def is_chosen(self, column: str, value: str | None) -> bool:
        """Return whether ``value`` passes the filter on ``column``, if there is one."""
        return column not in self.chosen or value in self.chosen[column]

    def list_files(self) -> dict[str, FileInfo]:
        """Return the matching files, keyed and sorted by path. Excluded folders are not listed."""
        file_system, base = resolve_filesystem(self.root)
        selectors = [FileSelector(base, recursive=True)]
        if "folder" in self.chosen:
            dirs = [f"{base}/{x}" if x else base for x in self.chosen["folder"]]
            entries = file_system.get_file_info(
                [x for x in dirs if os.path.normpath(x) == x]
            )
            selectors = [
                FileSelector(x.path) for x in entries if x.type == FileType.Directory
            ]
        files = {
            entry.path.removeprefix(f"{base}/"): entry
            for selector in selectors
            for entry in file_system.get_file_info(selector)
            if entry.is_file and self.is_chosen("file_name", entry.base_name)
        }
        return {
            x: files[x]
            for x in sorted(files)
            if not _TEMP_FILE_PATTERN.fullmatch(files[x].base_name)
        }

    def pack(self, splits: Sequence[_FileSplit]) -> list[InputPartition]:
        """Pack consecutive splits into partitions of roughly equal size in bytes."""
        costs = [split.end - split.start + _PROBE_BYTES for split in splits]
        target_bytes = min(self.part_bytes, sum(costs) / self.least_partitions)
        partitions, current_bytes = [[]], 0
        for split, cost in zip(splits, costs):
            if current_bytes >= target_bytes:
                partitions.append([])
                current_bytes = 0
            partitions[-1].append(tuple(split))
            current_bytes += cost
        return [InputPartition(partition_splits) for partition_splits in partitions]

    @contextmanager
    def open(self, path: str, size: int) -> Iterator[_RunFile]:
        """Open the file at ``path``, relative to the root."""
        file_system, base = resolve_filesystem(self.root)
        with file_system.open_input_file(f"{base}/{path}") as stream:
            yield _RunFile(stream, size)

    def rows(self, path: str, count: int, **columns: object) -> pa.RecordBatch:
        """Build ``count`` rows for a file. Scalars are repeated and omitted columns are null."""
        folder, _, file_name = path.rpartition("/")
        columns |= {"path": path, "folder": folder, "file_name": file_name}
        arrays = []
        for field in self.schema:
            values = columns.get(field.name)
            is_array = isinstance(values, np.ndarray | pa.Array)
            arrays.append(
                values if is_array else pa.repeat(pa.scalar(values, field.type), count)
            )
        return pa.record_batch(arrays, schema=self.schema)


class _BatchLineReader(_BaseReader, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Use the filters to prune files. Spark still applies every filter to the rows."""
        for pred in filters:
            if isinstance(pred, EqualTo | In) and len(pred.attribute) == 1:
                values = set(pred.value) if isinstance(pred, In) else {pred.value}
                self.chosen[pred.attribute[0]] = (
                    self.chosen.get(pred.attribute[0], values) & values
                )
        return filters

    def partitions(self) -> list[InputPartition]:
        splits = []
        for path, entry in self.list_files().items():
            step = max(self.part_bytes, math.ceil(entry.size / MAX_PARTS))
            for start in range(0, entry.size if path.endswith(".csv") else 0, step):
                splits.append(
                    _FileSplit(path, start, min(start + step, entry.size), entry.size)
                )
        return self.pack(splits)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in map(_FileSplit._make, partition.value):
            with self.open(split.path, split.size) as file:
                yield from self._read_part(file, split)

    def _read_part(self, file: _RunFile, split: _FileSplit) -> Iterator[pa.RecordBatch]:
        header = file.header()
        layout = _LAYOUT_BY_HEADER.get(header)
        if not (header and self.is_chosen("layout", layout)):
            return
        if layout is None:
            yield self.rows(split.path, int(split.start == 0), row_no=0, line=header)
            return
        row_no = sum(len(lines) for _, lines in file.lines(0, split.start))
        for starts, lines in file.lines(split.start, split.end):
            row_nos = row_no + np.arange(len(lines))
            line_cols = {"row_no": row_nos, "start_byte": starts, "line": lines}
            yield self.rows(
                split.path, len(lines), layout=layout, is_finished=True, **line_cols
            )
            row_no += len(lines)
        start, partial_line = (
            file.unfinished_line() if split.end == split.size else (0, "")
        )
        if partial_line:
            line_cols = {"row_no": row_no, "start_byte": start, "line": partial_line}
            yield self.rows(
                split.path, 1, layout=layout, is_finished=False, **line_cols
            )


class _StreamLineReader(_BaseReader, DataSourceStreamReader):
    """Streaming reader whose offsets hold each file's size, modification time and tail checksum."""

    latest: dict[str, list[int]] | None = None

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        files = {}
        for path, entry in self.list_files().items():
            files[path] = (self.latest or {}).get(path, [])
            if files[path][:2] != [entry.size, entry.mtime_ns]:
                with self.open(path, entry.size) as file:
                    files[path] = [entry.size, entry.mtime_ns, file.seam(entry.size)]
        self.latest = files
        return {"files": files}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        splits = []
        for path, current in end["files"].items():
            prev, size = start["files"].get(path), current[0]
            if current != prev:
                consumed, _, crc = prev if prev and prev[0] < size else (0, None, None)
                for lower in range(consumed, max(size, 1), self.part_bytes):
                    upper = min(lower + self.part_bytes, size)
                    splits.append(
                        _FileSplit(
                            path, lower, upper, size, crc if lower == consumed else None
                        )
                    )
        return self.pack(splits)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in map(_FileSplit._make, partition.value):
            with self.open(split.path, split.size) as file:
                can_resume = split.seam in (None, file.seam(split.start))
                yield from self._read_part(
                    file, split if can_resume else split._replace(start=0)
                )

    def _read_part(self, file: _RunFile, split: _FileSplit) -> Iterator[pa.RecordBatch]:
        header = file.header() if split.path.endswith(".csv") else None
        layout = _LAYOUT_BY_HEADER.get(header)
        count = 0
        partial_start = None
        split_cols = {"layout": layout, "part": split.start}
        if layout and self.is_chosen("layout", layout):
            for starts, lines in file.lines(split.start, split.end):
                line_cols = {
                    "line_no": count + np.arange(len(lines)),
                    "start_byte": starts,
                }
                yield self.rows(
                    split.path, len(lines), **split_cols, **line_cols, line=lines
                )
                count += len(lines)
            start, partial_line = (
                file.unfinished_line() if split.end == split.size else (0, "")
            )
            partial_start = start if partial_line else None
        reason = (
            None
            if layout
            else {None: "not_csv", "": "empty"}.get(header, "unknown_header")
        )
        summary = {
            "line_no": count,
            "start_byte": partial_start,
            "starts_over": split.start == 0,
        }
        yield self.rows(split.path, 1, **split_cols, **summary, reason=reason)


def _register_source(spark: SparkSession, part_bytes: int) -> dict[str, object]:
    """Register the data source and return its partition sizing options."""
    # Spark resolves Python sources in the thread's active session, which may not be ``spark``.
    spark.sparkContext._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(RunFileSource)
    return {
        "partBytes": part_bytes,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
