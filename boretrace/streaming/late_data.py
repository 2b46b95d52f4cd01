"""Keep streaming results exact when messages arrive days late, at a constant cost when on time.

One late message can affect many results: a launch's first force reading is its zero reference, and
an early OFF shifts every later session. Late messages are therefore never dropped. Spark's state
store holds the state of each live launch (``streaming.launches``). Messages (``streaming.history``)
and results are written to Parquet tables partitioned by time period and by launch or rig bucket.

A micro-batch recomputes each launch's results from its earliest new message onward, and reads only
the partitions from shortly before that time. For in-order messages this appends a few rows. The
cost of a late message is proportional to its lateness. Replays are idempotent: a batch rerun after
a restart detects the rows it already wrote, so nothing is lost or duplicated.

Short periods suit live messages, but a backlog would create a directory and a file per launch. If a
row's hour, quarter day, day or week has ended by the stream's clock, the row is instead written to
the last period of the longest such window. Readers check those partitions too; for in-order
messages they are in the future and do not exist yet.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from types import MappingProxyType

from pyarrow.fs import FileSelector, FileType
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boretrace.sources.storage import (
    ensure_checkpoint_dir,
    get_file_type,
    ensure_dir,
    qualify_path,
    resolve_filesystem,
)
from boretrace.sources.tables import (
    NULL_PARTITION,
    existing_folders,
    create_empty_df,
    read_partition_dirs,
)

Trigger = Mapping[str, str | bool]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# By default Spark would skip a file that arrives with a week-old modification time, and process a
# backlog of any size in a single batch.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": "10000"}

PARTITION_COLUMNS = ["period", "bucket"]
PARTITION_FIELDS = "second bigint, period bigint, bucket int"
# Tables with a row per message use short periods; those with a few rows per session use long ones.
PERIOD_S = 600
LONG_PERIOD_S = 7 * 86_400
# Backlog window lengths, each a multiple of the previous. Rows in a closed window share a period.
BACKLOG_PERIODS_S = (3_600, 6 * 3_600, 86_400, LONG_PERIOD_S)
NUM_BUCKETS = 16
CONSECUTIVE_LAUNCHES_PER_BUCKET = 64
# Number of small files allowed before compacting a partition that is still being written.
OPEN_PARTITION_SPARE_FILES = 30

# Maximum number of launches to broadcast when joining to messages. Larger sets are shuffled.
MAX_BROADCAST_LAUNCHES = 100_000
# Maximum number of periods to probe by path. Above this, listing the existing ones is cheaper.
MAX_PROBED_PERIODS = 1_000


class BatchAttempt:
    """One attempt at a micro-batch. If ``is_replay``, an earlier attempt may have written rows."""

    def __init__(self, spark: SparkSession, state_dir: str, batch_id: int) -> None:
        self.batch_id = batch_id
        self.folder = ensure_dir(spark, f"{state_dir}/attempt")
        file_system, marker_path = resolve_filesystem(f"{self.folder}/batch_id")
        marker = str(batch_id).encode()
        self.is_replay = False
        if file_system.get_file_info(marker_path).is_file:
            with file_system.open_input_stream(marker_path) as stream:
                self.is_replay = stream.read() == marker
        if not self.is_replay:
            with file_system.open_output_stream(marker_path) as stream:
                stream.write(marker)

    @property
    def may_find_rows(self) -> bool:
        """Whether an earlier attempt or stream may have already written this batch's rows."""
        return self.is_replay or self.batch_id == 0

    def once(self, name: str, rows: DataFrame) -> DataFrame:
        """Snapshot ``rows`` on the first attempt and return the same snapshot on replays.

        Use this for rows that are derived from the data they overwrite.
        """
        spark = rows.sparkSession
        folder = f"{self.folder}/{name}"
        with_batch_id = rows.withColumn("batch_id", F.lit(self.batch_id).cast("long"))

        def read_snapshot() -> DataFrame:
            snapshot = spark.read.schema(with_batch_id.schema).parquet(folder)
            return snapshot.filter(F.col("batch_id") == self.batch_id).drop("batch_id")

        is_committed = (
            self.is_replay
            and get_file_type(spark, f"{folder}/_SUCCESS") == FileType.File
        )
        if not is_committed or read_snapshot().isEmpty():
            with_batch_id.write.mode("overwrite").parquet(folder)
        return read_snapshot()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results once all have finished.

    A micro-batch is a sequence of small jobs, so adding executors does not reduce its latency.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def checkpoint_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Checkpoint a stateful micro-batch in the job's session, evaluating it exactly once.

    Adaptive query execution is disabled in a stateful query's session. The union switches
    sessions, because it inherits the session of its left side.
    """
    ensure_checkpoint_dir(spark)
    return create_empty_df(spark, batch.schema).union(batch).checkpoint()


def with_partition_columns(
    rows: DataFrame,
    time: str,
    period_s: int = PERIOD_S,
    by_rig: bool = False,
    clock: int | None = None,
) -> DataFrame:
    """Add the ``PARTITION_FIELDS``. Unlike a local timestamp, ``second`` allows data skipping.

    Consecutive launches share a bucket, so a small lab writes few files. If the stream's ``clock``
    is given (in microseconds), old rows share a period, so a backlog also writes few files.
    """
    bucket_key = (
        F.hash("rig_id")
        if by_rig
        else F.floor(F.col("launch_id") / CONSECUTIVE_LAUNCHES_PER_BUCKET)
    )
    epoch_seconds = (F.col(time) - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "long"
    )
    period, *backlog_periods = _candidate_periods(period_s)
    if backlog_periods and clock is not None:
        current_period = clock // (period_s * 1_000_000)
        period = F.greatest(
            period, *[F.when(last < current_period, last) for last in backlog_periods]
        )
    return rows.withColumn("second", epoch_seconds).withColumns(
        {"period": period, "bucket": F.pmod(bucket_key, NUM_BUCKETS).cast("int")}
    )


def explode_candidate_periods(keys: DataFrame) -> DataFrame:
    """Explode each ``with_partition_columns`` row into one row per period that may store it."""
    periods = F.array_distinct(F.array(_candidate_periods(PERIOD_S)))
    return keys.withColumn("period", F.explode(periods))


def _candidate_periods(period_s: int) -> list[Column]:
    """Return the period of a row's ``second``, then the backlog periods that may store the row."""
    period = F.floor(F.col("second") / period_s)
    return [
        period,
        *(
            period - F.pmod(period, size) + size - 1
            for size in _backlog_sizes(period_s)
        ),
    ]


def _backlog_sizes(period_s: int) -> list[int]:
    """Return the ``BACKLOG_PERIODS_S`` values longer than ``period_s``, as period counts."""
    return [seconds // period_s for seconds in BACKLOG_PERIODS_S if seconds > period_s]


def read_since(
    spans: DataFrame,
    folder: str,
    schema: StructType | str,
    time: str,
    period_s: int = PERIOD_S,
) -> DataFrame:
    """Read each launch's stored rows with ``time`` at or after its ``since``, or a null period.

    ``spans`` has one row per ``launch_id``, with ``last_at`` marking the end of that launch's rows.
    Its other columns are joined onto the result.
    """
    spark, partition_dirs = spans.sparkSession, []
    empty_df = create_empty_df(spark, schema)
    if get_file_type(spark, folder) == FileType.Directory:
        with_last_period = with_partition_columns(
            spans, "last_at", period_s
        ).withColumnRenamed("period", "last_period")
        span_groups = (
            with_partition_columns(with_last_period, "since", period_s)
            .groupBy("bucket", "period")
            .agg(
                F.max("last_period").alias("last"),
                F.min("second").alias("second"),
                F.count("*"),
            )
            .collect()
        )
        non_null_groups = [group for group in span_groups if group.period is not None]
        period_ranges = [
            (group.period, group.last, f"/bucket={group.bucket}")
            for group in non_null_groups
        ]
        null_period_dirs = {
            f"period={NULL_PARTITION}/bucket={group.bucket}" for group in span_groups
        }
        period_dirs = list_period_dirs(spark, folder, period_ranges, period_s)
        partition_dirs = existing_folders(spark, folder, period_dirs | null_period_dirs)
    if not partition_dirs:
        return filter_since(empty_df, spans, time)

    min_second = min((group.second for group in non_null_groups), default=0)
    is_recent = F.col("second").isNull() | (F.col("second") >= min_second)
    if sum(group[-1] for group in span_groups) <= MAX_BROADCAST_LAUNCHES:
        spans = F.broadcast(spans)
    rows = read_partition_dirs(spark, folder, partition_dirs, empty_df.schema).filter(
        is_recent
    )
    return filter_since(rows, spans, time).checkpoint()


def filter_since(rows: DataFrame, spans: DataFrame, time: str) -> DataFrame:
    """Apply the join and time filter of ``read_since`` to an existing DataFrame."""
    should_keep = F.col("second").isNull() | (F.col(time) >= F.col("since"))
    return (
        rows.join(spans.drop("last_at"), "launch_id").filter(should_keep).drop("since")
    )


def list_period_dirs(
    spark: SparkSession,
    folder: str,
    reaches: Collection[tuple[int, int, str]],
    period_s: int,
) -> set[str]:
    """Return candidate partition paths for each (first period, last period, subpath) range.

    A message timestamped decades ago spans millions of periods, so large ranges are limited to the
    periods that exist in the table. Backlog periods that may hold a range's rows are included.
    """
    sizes = _backlog_sizes(period_s)
    backlog_partitions = {
        (last - last % size + size - 1, subpath)
        for _, last, subpath in reaches
        for size in sizes
    }
    reaches = [
        *reaches,
        *((period, period, subpath) for period, subpath in backlog_partitions),
    ]
    if sum(last - first for first, last, _ in reaches) <= MAX_PROBED_PERIODS:
        candidates = [
            (range(first, last + 1), subpath) for first, last, subpath in reaches
        ]
    else:
        file_system, base_path = resolve_filesystem(qualify_path(spark, folder))
        entries = file_system.get_file_info(
            FileSelector(base_path, allow_not_found=True)
        )
        matches = (
            re.fullmatch(r"period=(-?\d+)", entry.base_name) for entry in entries
        )
        stored_periods = sorted(int(match[1]) for match in matches if match)
        candidates = [
            (
                stored_periods[
                    bisect_left(stored_periods, first) : bisect_right(
                        stored_periods, last
                    )
                ],
                subpath,
            )
            for first, last, subpath in reaches
        ]
    return {
        f"period={period}{subpath}"
        for periods, subpath in candidates
        for period in periods
    }
