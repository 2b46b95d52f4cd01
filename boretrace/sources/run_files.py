"""Read the loggers' CSV run files into typed, numbered rows, and write them back.

Run files have no quoting and may contain any byte. Line order must be preserved, and rejected
records must be reported by line and cell. Spark's CSV reader supports none of this, so lines and
cells are split with string functions and parsed against the declared schema of each layout.

File listing is distributed, and the executors open files from a DataFrame of paths.
"""

import io
import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import SAMPLE_COLUMNS, CHANNELS
from boretrace.sources import storage

ENCODING = "ISO-8859-1"
LINE_END = "\r\n"

# The declared schema of each layout: its columns in order, with the headers the loggers write.
# ``marker`` is a string and all other columns are doubles.
LAYOUTS = {
    "L5": {
        "t_s": "Vrijeme (s)",
        "force_n": "Aksijalna sila (N)",
        "temp1_c": "Temperatura Ch1 (°C)",
        "temp2_c": "Temperatura Ch2 (°C)",
        "marker": "Signal OFF Received",
    },
    "L6": {
        "t_s": "Vrijeme (s)",
        "force_n": "Aksijalna sila (N)",
        "feed_mm_s": "Posmicna brzina (mm/s)",
        "temp1_c": "Temperatura Ch1 (°C)",
        "temp2_c": "Temperatura Ch2 (°C)",
        "marker": "Signal Received Time",
    },
}
HEADERS = {layout: ",".join(columns.values()) for layout, columns in LAYOUTS.items()}

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "nan",
    "-nan",
    "NaN",
    "-NaN",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "null",
    "NULL",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Group 1 captures the first non-empty line, without its line terminator.
FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"

# Number of bytes a task reads from a file at a time.
PART_BYTES = 8 * 2**20

# A cast would also accept "0x1p3", "1d" or "Infinity". Rejecting those letters allows only decimals.
_NON_DECIMAL_CHAR_PATTERN = r"[^ 0-9eE.+-]"
# The format has no quoting, so a marker cannot contain these characters.
_INVALID_CELL_CHAR_PATTERN = r'[,"\r\n]|[^\x00-\xFF]'
_NON_EMPTY_LINE = re.compile(rb"(?m)^(?!\r?$)")
_LINES_PER_PART = 8_192
_MAX_NAME_LENGTH = 120


def detect_layout(header: Column) -> Column:
    """Return the layout whose header matches exactly, or null if none does."""
    return F.when(header == HEADERS["L5"], "L5").when(header == HEADERS["L6"], "L6")


def run_file_name(started_at: Column) -> Column:
    """Build ``output_YYYYMMDD_HHMMSS.csv``. Avoids ``date_format``, which uses the session time zone."""
    truncated_timestamp = F.substring_index(started_at.cast("string"), ".", 1)
    return F.format_string(
        "output_%s.csv", F.translate(truncated_timestamp, " -:", "_")
    )


def sanitize_name(name: Column) -> Column:
    """Convert a name from the data to a single safe path segment. Distinct names may collide."""
    sanitized = F.regexp_replace(
        F.right(name, F.lit(_MAX_NAME_LENGTH)), r"[^A-Za-z0-9._-]", "-"
    )
    return F.regexp_replace(sanitized, r"\A(?![A-Za-z0-9])", "x")


def get_latest_revisions(uploads: DataFrame) -> DataFrame:
    """Return the row with the highest revision for each ``run_id``, regardless of upload time.

    Spark keeps only each partition's top row per key before the shuffle, so a file with many
    revisions does not cause skew.
    """
    revision_window = Window.partitionBy("run_id").orderBy(F.desc("revision"))
    return (
        uploads.withColumn("age", F.row_number().over(revision_window))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def split_lines(files: DataFrame, layouts: Sequence[str] = tuple(LAYOUTS)) -> DataFrame:
    """Split ``content`` into non-empty lines, as ``run_id``, ``layout``, ``row_no`` and ``line``.

    The header is row 0, and is the only row returned for a file matching none of the ``layouts``.
    Each part of a file after the first must supply the ``header`` and its ``lines_before`` offset.
    """
    if "header" not in files.columns:
        files = files.withColumns({"header": F.lit(None), "lines_before": F.lit(0)})
    text = F.concat(F.decode("content", ENCODING), F.lit("\n"))
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    selected_lines = F.when(F.col("layout").isin(*layouts), F.col("lines")).when(
        F.col("lines_before") == 0, F.slice("lines", 1, 1)
    )
    return (
        files.select("run_id", "header", "lines_before", lines.alias("lines"))
        .withColumn("layout", detect_layout(F.coalesce("header", F.get("lines", 0))))
        .select(
            "run_id",
            "layout",
            "lines_before",
            F.posexplode(selected_lines).alias("index", "line"),
        )
        .withColumn("row_no", F.col("lines_before") + F.col("index"))
        .select("run_id", "layout", "row_no", "line")
    )


def read_files(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Read file contents for ``split_lines``, given each ``run_id``, ``path`` and ``size`` in bytes.

    Small files are read whole, and only their paths are shuffled. Files larger than ``part_bytes``
    are read in line-aligned parts. Lines are counted first in all parts but the last, so that each
    part can be numbered independently. ``files`` is evaluated more than once, so checkpoint it first.
    """

    def read_part(path: str, start: int) -> tuple[str | None, bytes]:
        file_system, fs_path = storage.resolve_filesystem(path)
        header = None
        with io.BufferedReader(file_system.open_input_file(fs_path)) as stream:
            if start:
                first_line = next(filter(_NON_EMPTY_LINE.match, stream), b"")
                header = (
                    first_line.removesuffix(b"\n").removesuffix(b"\r").decode(ENCODING)
                )
                # A line belongs to the part in which it starts.
                stream.seek(start - 1)
                stream.readline()
            remaining_bytes = min(start + part_bytes, stream.raw.size()) - stream.tell()
            return header, (
                stream.read(remaining_bytes - 1) + stream.readline()
                if remaining_bytes > 0
                else b""
            )

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                (
                    len(
                        _NON_EMPTY_LINE.findall(
                            read_part(part["path"], part["start"])[1]
                        )
                    )
                    if part["start"] + part_bytes < part["size"]
                    else 0
                )
                for part in batch.to_pylist()
            ]
            yield batch.append_column("lines", pa.array(counts, pa.int64()))

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers, contents, buffered_bytes = [], [], 0
            for end, part in enumerate(batch.to_pylist(), 1):
                header, content = read_part(part["path"], part["start"])
                headers.append(header)
                contents.append(content)
                buffered_bytes += len(content)
                if buffered_bytes >= part_bytes or end == len(batch):
                    yield (
                        batch.select(["run_id", "lines_before"])[
                            end - len(contents) : end
                        ]
                        .append_column("header", pa.array(headers, pa.string()))
                        .append_column("content", pa.array(contents, pa.binary()))
                    )
                    headers, contents, buffered_bytes = [], [], 0

    run_id_ddl = files.select("run_id").schema.toDDL()
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_large = F.col("size") > part_bytes
    zero = F.lit(0).cast("long")
    parts = files.filter(~is_large).select(
        "run_id", "path", zero.alias("start"), zero.alias("lines_before")
    )
    if files.filter(is_large).count():
        start_offsets = F.sequence(zero, F.col("size") - 1, F.lit(part_bytes))
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("path").orderBy("start")
        )
        parts = parts.unionByName(
            files.filter(is_large)
            .select("run_id", "path", "size", F.explode(start_offsets).alias("start"))
            .repartition(num_partitions, "path", "start")
            .mapInArrow(
                count_lines,
                f"{run_id_ddl}, path string, size long, start long, lines long",
            )
            .withColumn("lines_before", cumulative_lines - F.col("lines"))
            .select(parts.columns)
        )
    return parts.repartition(num_partitions, "path", "start").mapInArrow(
        read_parts, f"{run_id_ddl}, lines_before long, header string, content binary"
    )


def parse_lines(
    lines: DataFrame,
    missing_words: Sequence[str] = NULL_TOKENS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse the output of ``split_lines`` into typed columns. ``is_sample`` marks valid data lines.

    Invalid lines have a ``reason``, the failing ``cell_no`` and their raw text in ``line``. The
    columns named in ``carry`` are passed through.
    """
    numeric_columns = ["t_s", *CHANNELS]

    def get_cell_no(name: str) -> Column:
        l5_position, l6_position = (
            [*LAYOUTS[layout]].index(name) + 1 if name in LAYOUTS[layout] else None
            for layout in ("L5", "L6")
        )
        return F.when(F.col("has_feed"), l6_position).otherwise(l5_position)

    def has_value(name: str) -> Column:
        cell = F.col(f"text_{name}")
        return (F.octet_length(cell) > 0) & ~cell.isin(*missing_words)

    def parse_number(name: str) -> Column:
        cell = F.col(f"text_{name}")
        has_valid_chars = (F.octet_length(cell) > 0) & ~cell.rlike(
            _NON_DECIMAL_CHAR_PATTERN
        )
        return F.when(has_valid_chars, cell.try_cast("double"))

    def is_invalid_number(name: str) -> Column:
        return F.coalesce(F.abs(name) == float("inf"), has_value(name))

    reason = (
        F.when(F.col("row_no") == 0, None)
        .when(F.size("cells") > get_cell_no("marker"), "too_many_cells")
        .when(F.col("t_s").isNull() & ~has_value("t_s"), "no_time")
        .when(F.col("unreadable_cell").isNotNull(), "bad_number")
    )
    error_cell_no = (
        F.when(F.col("reason") == "too_many_cells", get_cell_no("marker") + 1)
        .when(F.col("reason") == "no_time", 1)
        .when(F.col("reason") == "bad_number", F.col("unreadable_cell"))
    )
    first_invalid_cell = F.coalesce(
        *[
            F.when(is_invalid_number(name), get_cell_no(name))
            for name in numeric_columns
        ]
    )
    parsed = F.struct(
        F.col("row_no").cast("long").alias("row_no"),
        *numeric_columns,
        F.when(has_value("marker"), F.col("text_marker")).alias("marker"),
        ((F.col("row_no") > 0) & F.col("reason").isNull()).alias("is_sample"),
        "reason",
        error_cell_no.alias("cell_no"),
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    return (
        lines.withColumns(
            {"cells": F.split("line", ","), "has_feed": F.col("layout") == "L6"}
        )
        .withColumns(
            {
                f"text_{name}": F.try_element_at("cells", get_cell_no(name))
                for name in SAMPLE_COLUMNS
            }
        )
        .withColumns({name: parse_number(name) for name in numeric_columns})
        .withColumn("unreadable_cell", first_invalid_cell)
        .withColumn("reason", reason)
        # The generator blocks predicate pushdown, which would repeat the parsing in every filter.
        .select("run_id", "layout", *carry, F.inline(F.array(parsed)))
    )


def add_file_status(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, if it is readable, its ``layout`` and line counts.

    ``catalog`` has one row per file, with at least ``run_id`` and ``file_name``. ``lines`` is the
    output of ``parse_lines`` for the ``.csv`` files.
    """
    is_readable = F.col("layout").isNotNull()
    line_counts = lines.groupBy("run_id", "layout").agg(
        F.count("*").alias("line_count"),
        F.when(is_readable, F.count_if("is_sample")).alias("good_lines"),
        F.when(is_readable, F.count("reason")).alias("bad_lines"),
    )
    status = (
        F.when(~F.col("file_name").endswith(".csv"), "not_csv")
        .when(F.col("line_count").isNull(), "empty")
        .when(~is_readable, "unknown_header")
        .when(F.col("line_count") == 1, "header_only")
        .otherwise("ok")
    )
    return catalog.join(line_counts, "run_id", "left").select(
        *catalog.columns, status.alias("status"), "layout", "good_lines", "bad_lines"
    )


def land_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Write the latest ``.csv`` uploads as files, and return each one's ``path`` and ``size``.

    File names are prefixed with ``<run_id>_`` to prevent collisions.
    """
    file_name = F.concat_ws("_", "run_id", sanitize_name(F.col("file_name")))
    csv_files = (
        get_latest_revisions(uploads)
        .filter(F.col("file_name").endswith(".csv"))
        .select(
            F.concat_ws("/", sanitize_name(F.col("folder")), file_name).alias("path"),
            "content",
        )
        .withColumns({"kept_bytes": F.lit(0), "is_last": F.lit(True)})
    )
    return storage.write_named_files(csv_files, root)


def load_uploads(
    uploads: DataFrame, layouts: Sequence[str] = tuple(LAYOUTS)
) -> tuple[DataFrame, DataFrame]:
    """Stage the latest ``.csv`` uploads in their folders, and load them from there.

    Returns the outputs of ``add_file_status`` and ``parse_lines``. Only the header is kept for files
    matching none of the ``layouts``. Parsed lines are materialised in shared storage so that
    downstream jobs with several outputs parse them only once.
    """
    spark = uploads.sparkSession
    root = storage.new_shared_dir(spark, "uploads")

    landed = land_uploads(uploads, f"{root}/folders")
    run_id = F.regexp_extract("path", r"/(-?\d+)_[^/]*\z", 1).cast("long")
    parsed = parse_lines(
        split_lines(read_files(landed.withColumn("run_id", run_id)), layouts)
    )
    parsed.write.parquet(f"{root}/lines")
    lines = spark.read.schema(parsed.schema).parquet(f"{root}/lines")

    catalog = get_latest_revisions(
        uploads.select("run_id", "revision", "folder", "file_name")
    )
    return add_file_status(catalog, lines), lines


def load_folders(
    spark: SparkSession,
    locations: Sequence[str],
    part_bytes: int = PART_BYTES,
    layouts: Sequence[str] = tuple(LAYOUTS),
) -> tuple[DataFrame, DataFrame]:
    """Load the given files and folders non-recursively, returning results like ``load_uploads``.

    A file's ``run_id`` is its qualified path. Each folder is listed by an executor.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            name for batch in batches for name in batch["location"].to_pylist()
        ):
            file_system, path = storage.resolve_filesystem(location)
            file_infos, folder = [file_system.get_file_info(path)], location.rpartition(
                "/"
            )[0]
            if file_infos[0].type == fs.FileType.Directory:
                file_infos, folder = (
                    file_system.get_file_info(fs.FileSelector(path)),
                    location,
                )
            entries = (
                {"folder": folder, "file_name": entry.base_name, "size": entry.size}
                for entry in file_infos
                if entry.is_file
            )
            while chunk := list(islice(entries, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk)

    input_paths = {storage.qualify_path(spark, location) for location in locations}
    redundant_paths = {
        path
        for path in input_paths
        if path.rpartition("/")[0] in input_paths
        and storage.get_file_type(spark, path) == fs.FileType.File
    }
    lines_dir = storage.new_shared_dir(spark, "lines")
    listing = (
        spark.createDataFrame(
            [(path,) for path in sorted(input_paths - redundant_paths)],
            "location string",
        )
        .mapInArrow(list_files, "folder string, file_name string, size long")
        .withColumn("run_id", F.concat_ws("/", "folder", "file_name"))
        .checkpoint()
    )
    csv_files = listing.filter(F.col("file_name").endswith(".csv"))
    parts = read_files(csv_files.withColumn("path", F.col("run_id")), part_bytes)
    parsed = parse_lines(split_lines(parts, layouts))
    parsed.write.parquet(lines_dir)
    lines = spark.read.schema(parsed.schema).parquet(lines_dir)
    return (
        add_file_status(listing.select("run_id", "folder", "file_name"), lines),
        lines,
    )


def format_csv_line() -> Column:
    """Format a NaN-free row as a CSV line in its ``layout``, without the line terminator."""
    cells = {name: F.col(name).cast("string") for name in SAMPLE_COLUMNS}
    cells["marker"] = F.regexp_replace("marker", _INVALID_CELL_CHAR_PATTERN, "?")
    l5_line, l6_line = (
        F.concat_ws(
            ",", *[F.coalesce(cells[name], F.lit("")) for name in LAYOUTS[layout]]
        )
        for layout in ("L5", "L6")
    )
    return F.when(F.col("layout") == "L6", l6_line).otherwise(l5_line)


def write_run_files(
    files: DataFrame, rows: DataFrame, key_columns: list[str], root: str
) -> DataFrame:
    """Write one CSV file per row of ``files``, and return each one's ``path`` and ``size``.

    ``files`` has the ``key_columns``, ``layout``, a ``path`` under ``root`` and ``kept_bytes``. If
    ``kept_bytes`` is null, the file is written with a header and overwrites any existing file;
    otherwise rows are appended at that byte offset. ``rows`` must be deduplicated and have the
    ``key_columns``, ``layout``, ``row_no`` and sample columns. Rows are formatted and sorted in
    parts of bounded size, so the task that writes a file only has to stream them out.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_no", "line")))["line"]
    bodies = (
        rows.withColumn("line", format_csv_line())
        .groupBy(
            *key_columns, F.floor(F.col("row_no") / _LINES_PER_PART).alias("part_no")
        )
        .agg(
            F.concat(F.array_join(sorted_lines, LINE_END), F.lit(LINE_END)).alias(
                "text"
            )
        )
        .join(files.select(*key_columns, "path"), key_columns)
        .select("path", "part_no", "text")
    )
    header = (
        F.when(F.col("kept_bytes").isNotNull(), "")
        .when(F.col("layout") == "L6", HEADERS["L6"] + LINE_END)
        .otherwise(HEADERS["L5"] + LINE_END)
    )
    headers = files.select(
        "path", F.lit(-1).alias("part_no"), header.alias("text"), "kept_bytes"
    )
    eof_markers = files.select("path", F.lit("").alias("text"))
    parts = (
        headers.unionByName(bodies, allowMissingColumns=True)
        .unionByName(eof_markers, allowMissingColumns=True)
        .repartition("path")
        .sortWithinPartitions("path", F.asc_nulls_last("part_no"))
        .withColumns(
            {
                "content": F.encode("text", ENCODING),
                "is_last": F.col("part_no").isNull(),
            }
        )
    )
    return storage.write_named_files(parts, root)
