"""Per-feed processing of recorded live feeds: zeroing, taring, packet decoding and delivery audits.

A *launch* is one start of a logger program. Its first force reading is its *zero offset*, the
baseline for all its force measurements. Messages are deduplicated.
"""

from functools import reduce

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import (
    COUNTS_PER_NEWTON,
    PACKET_BYTES,
    Z_AXIS,
    decode_big_endian_float,
    count_distinct_if,
)
from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.sources.schemas import (
    FEED_PACKETS,
    FORCE_READINGS,
    LOGGER_LAUNCHES,
    SCHEMAS,
)
from boretrace.sources.storage import get_file_type, new_shared_dir
from boretrace.sources.tables import read_partitions, id_partition, upsert


def with_zero_offsets(launches: DataFrame, force_readings: DataFrame) -> DataFrame:
    """Add each launch's zero offset ``zero_counts``, its timestamp ``read_at``, and a ``status``.

    ``force_readings`` must have the Z-axis value in ``counts``. Only the first reading is used: if
    its value is null the logger refuses to start, even if later readings are valid.
    """
    first_readings = force_readings.groupBy("launch_id").agg(
        F.min_by("counts", "seq").alias("zero_counts"),
        F.min_by("arrived_at", "seq").alias("read_at"),
    )
    status = (
        F.when(F.col("read_at").isNull(), "no_reading")
        .when(F.col("zero_counts").isNull(), "refused")
        .otherwise("ok")
    )
    return launches.join(first_readings, "launch_id", "left").withColumn(
        "status", status
    )


def compute_feed_extents(launches: DataFrame, **feeds: DataFrame) -> DataFrame:
    """Compute the sequence range and message counts per launch and feed.

    Returns ``first_seq``, ``last_seq``, and counts of distinct ``messages`` and stored ``rows``.
    A launch's record in ``launches`` is treated as a single-message feed.
    """
    feeds["logger_launches"] = launches.withColumn("seq", F.lit(1))
    seq_dfs = [
        feeds[name].select("launch_id", F.lit(name).alias("feed"), "seq")
        for name in feeds
    ]
    blocks = reduce(DataFrame.union, seq_dfs).groupBy(
        "launch_id", "feed", F.shiftright("seq", 6)
    )
    return (
        blocks.agg(F.min("seq"), F.max("seq"), count_distinct_if("seq"), F.count("*"))
        .toDF("launch_id", "feed", "block", "first_seq", "last_seq", "messages", "rows")
        .groupBy("launch_id", "feed")
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("messages").alias("messages"),
            F.sum("rows").alias("rows"),
        )
        .withColumn("shelf", id_partition("launch_id"))
    )


def quarantine_partial_launches(extents: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine launches with less data than was already merged, and return their IDs.

    An isolated duplicate or late message must not overwrite a complete launch, so ``merged_feeds``
    in ``output_dir`` stores the ``compute_feed_extents`` result for every launch that has a launch
    record, force readings and control signals. A later input must cover the same sequence ranges
    with at least as many messages. Otherwise the launch is upserted into ``partial_launches`` with
    the extents it fails to cover, and the caller must leave its stored data unchanged.
    """
    merged_dir = f"{output_dir}/merged_feeds"
    input_keys = extents.select("launch_id", "shelf")
    extents = extents.drop("rows")
    partial = extents.limit(0)
    if get_file_type(extents.sparkSession, merged_dir) == FileType.Directory:
        new = F.col("new")
        covers_range = (new["first_seq"] <= F.col("first_seq")) & (
            new["last_seq"] >= F.col("last_seq")
        )
        incoming_extents = extents.select(
            "launch_id", "feed", F.struct("*").alias("new")
        )
        partial = (
            read_partitions(input_keys.select("shelf"), merged_dir, extents.schema)
            .join(input_keys, "launch_id", "left_semi")
            .join(incoming_extents, ["launch_id", "feed"], "left")
            .filter(
                new.isNull() | ~covers_range | (new["messages"] < F.col("messages"))
            )
            .drop("new")
            .checkpoint()
        )
        upsert(partial, input_keys, f"{output_dir}/partial_launches", ["shelf"])

    required_feeds = ("logger_launches", "force_readings", "control_signals")
    present_count = F.count_if(F.col("feed").isin(*required_feeds)).over(
        Window.partitionBy("launch_id")
    )
    merged = (
        extents.join(partial, "launch_id", "left_anti")
        .withColumn("needs_met", present_count)
        .filter(F.col("needs_met") == len(required_feeds))
        .drop("needs_met")
    )
    upsert(merged, merged.select("launch_id", "shelf"), merged_dir, ["shelf"])
    return partial.select("launch_id")


def zero_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's force zero offset and flag launches that must refuse to start."""
    launches = spark.read.schema(LOGGER_LAUNCHES).parquet(
        f"{data_dir}/logger_launches.parquet"
    )
    readings = spark.read.schema(FORCE_READINGS).parquet(
        f"{data_dir}/force_readings.parquet"
    )
    with_offsets = with_zero_offsets(
        launches, readings.withColumn("counts", F.get("axes", Z_AXIS))
    )
    return with_offsets.select(
        "launch_id", "rig_id", "status", "zero_counts", "read_at"
    )


def tare_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw sensor counts to axial force in newtons, relative to each launch's zero offset.

    Counts decrease under load, so the sign is inverted. Launches with no zero offset are dropped.
    """
    readings = spark.read.schema(FORCE_READINGS).parquet(
        f"{data_dir}/force_readings.parquet"
    )

    with_offsets = with_window_columns(
        readings.withColumn("counts", F.get("axes", Z_AXIS)).drop("axes"),
        partition_by=["launch_id"],
        order_by=["seq"],
        split=detect_oversized_groups(readings, ["launch_id"]),
        drop_repeats=True,
        overall={"zero_counts": F.min_by("counts", "seq")},
    )
    return (
        with_offsets.withColumn(
            "force_n", (F.col("zero_counts") - F.col("counts")) / COUNTS_PER_NEWTON
        )
        .filter(F.col("force_n").isNotNull())
        .select("launch_id", "seq", "rig_id", "arrived_at", "force_n")
    )


def decode_feed_packets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the controller's feed packets, and write malformed ones to ``bad_packets``."""
    output_dir = output_dir or new_shared_dir(spark, "feed-packets")
    packets = spark.read.schema(FEED_PACKETS).parquet(
        f"{data_dir}/feed_packets.parquet"
    )

    byte_count = F.coalesce(F.length("payload"), F.lit(0))
    bad_packets = packets.filter(~byte_count.isin(0, PACKET_BYTES)).distinct()
    bad_packets.write.parquet(f"{output_dir}/bad_packets")

    status = (
        F.when(byte_count == 0, "empty")
        .when(byte_count != PACKET_BYTES, "bad_length")
        .when(F.col("feed_mm_s").isNull(), "not_finite")
        .otherwise("ok")
    )
    return (
        packets.select("launch_id", "seq", "payload")
        .distinct()
        .withColumns(
            {
                "byte_count": byte_count,
                "feed_mm_s": decode_big_endian_float(F.col("payload")),
            }
        )
        .select("launch_id", "seq", "byte_count", status.alias("status"), "feed_mm_s")
    )


def feed_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each feed rate and its age to the next force reading only.

    Each reading takes the latest packet received since the previous reading; ``overwritten`` counts
    the superseded packets. Both feeds are unioned into one timeline to avoid a range join.
    """
    launches = spark.read.schema(LOGGER_LAUNCHES).parquet(
        f"{data_dir}/logger_launches.parquet"
    )
    readings = spark.read.schema(FORCE_READINGS).parquet(
        f"{data_dir}/force_readings.parquet"
    )
    packets = spark.read.schema(FEED_PACKETS).parquet(
        f"{data_dir}/feed_packets.parquet"
    )

    message_columns = ["launch_id", "seq", "arrived_at"]
    is_reading = F.col("is_reading")
    force_events = readings.filter(F.get("axes", Z_AXIS).isNotNull()).select(
        *message_columns, F.lit(True).alias("is_reading")
    )
    packet_events = packets.filter(F.length("payload") == PACKET_BYTES).select(
        *message_columns,
        F.lit(False).alias("is_reading"),
        decode_big_endian_float(F.col("payload")).alias("feed_mm_s"),
    )
    timeline = force_events.unionByName(packet_events, allowMissingColumns=True).join(
        launches.filter(F.col("logger") == "regulation"), "launch_id", "left_semi"
    )
    launch_ids = readings.select("launch_id").union(packets.select("launch_id"))
    oversized_launches = detect_oversized_groups(launch_ids, ["launch_id"])

    # On equal timestamps the packet sorts before the reading, so it is matched to that reading.
    arrival_order = ["arrived_at", "is_reading", "seq"]
    with_latest_packet = with_window_columns(
        timeline,
        partition_by=["launch_id"],
        order_by=arrival_order,
        split=oversized_launches,
        drop_repeats=True,
        running_sum={"packets_so_far": (~is_reading).cast("int")},
        latest={
            "packet": F.when(~is_reading, F.struct("seq", "arrived_at", "feed_mm_s"))
        },
    )
    with_prev_count = with_window_columns(
        with_latest_packet.filter(is_reading),
        partition_by=["launch_id"],
        order_by=arrival_order,
        split=oversized_launches,
        lag={"packets_before": F.col("packets_so_far")},
    )

    new_packet_count = F.col("packets_so_far") - F.coalesce("packets_before", F.lit(0))
    packet = F.when(new_packet_count > 0, F.col("packet"))
    age_s = (F.col("arrived_at") - packet["arrived_at"]).cast("decimal(18,6)")
    return with_prev_count.select(
        "launch_id",
        "seq",
        packet["seq"].alias("packet_seq"),
        packet["feed_mm_s"].alias("feed_mm_s"),
        (age_s * 1_000_000).cast("long").alias("age_us"),
        F.greatest(new_packet_count - 1, F.lit(0)).alias("overwritten"),
    )


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and lost messages per rig and feed.

    Losses are detected as gaps in ``seq``, so those after a launch's last message are undetectable.
    """
    feeds = [
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
        .select("launch_id", "seq", "rig_id", F.lit(name).alias("feed"))
        for name in (
            "force_readings",
            "temp_readings",
            "feed_packets",
            "control_signals",
        )
    ]
    messages = reduce(DataFrame.unionByName, feeds)
    stored_counts = messages.groupBy("rig_id", "feed").agg(
        F.count_distinct("launch_id").alias("launches"),
        F.count("*").alias("stored_rows"),
    )

    deduplicated = with_window_columns(
        messages,
        partition_by=["launch_id", "feed"],
        order_by=["seq"],
        split=detect_oversized_groups(messages, ["launch_id", "feed"]),
        drop_repeats=True,
        lag={"seq_before": F.col("seq")},
    )
    gap = F.col("seq") - F.coalesce("seq_before", F.lit(0)) - 1
    delivery_stats = deduplicated.groupBy("rig_id", "feed").agg(
        F.count("*").alias("messages"),
        F.sum(gap).alias("lost_messages"),
        F.max(gap).alias("longest_loss"),
    )
    return stored_counts.join(delivery_stats, ["rig_id", "feed"])
