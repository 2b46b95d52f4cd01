"""Forward as-of lookup within a run whose timestamps may be non-monotonic.

An as-of join requires monotonic timestamps, and a self-join is quadratic. Instead, rows are grouped
into a tree of blocks, each indexed by its maximum timestamp. Each row searches its own block first.
On a miss, the search moves up the tree to find the first later block whose maximum is at or after
the target, then descends into it. No task holds more than one block, regardless of run length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boretrace.sources.storage import ensure_checkpoint_dir

# Tree fan-out: a block holds up to 2 ** BLOCK_BITS adjacent rows or child blocks.
BLOCK_BITS = 10


def forward_asof_lookup(
    rows: DataFrame, target: Column, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with ``value`` from the run's first later row where ``t_s >= target``.

    ``rows`` must be unique on (``run_id``, ``row_no``), where ``row_no`` is positive and defines
    the row order. The input is read several times, so checkpoint it first. The result is null if
    no row matches.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    max_row_no = rows.agg(F.max("row_no")).first()[0] or 0
    nodes_df = rows.select("run_id", "row_no", "t_s", value).toDF(
        "run_id", "place", "t_s", "value"
    )
    levels = []
    while not levels or max_row_no >> (BLOCK_BITS * len(levels)):
        entries = F.sort_array(F.collect_list(F.struct("place", "t_s", "value")))
        by_block = nodes_df.groupBy(
            "run_id", F.shiftright("place", BLOCK_BITS).alias("_block")
        )
        levels.append(by_block.agg(entries.alias("_entries")).checkpoint())
        nodes_df = levels[-1].select(
            "run_id",
            F.col("_block").alias("place"),
            F.array_max("_entries.t_s").alias("t_s"),
            F.lit(None).cast(rows.schema[value].dataType).alias("value"),
        )

    def probe_block(probe_df: DataFrame, level: int, block_id: Column) -> DataFrame:
        position = F.shiftright("row_no", BLOCK_BITS * level)
        candidates = F.filter(
            "_entries", lambda x: (x["place"] > position) & (x["t_s"] >= target)
        )
        return (
            probe_df.withColumn("_block", block_id)
            .join(levels[level], ["run_id", "_block"], "left")
            .select(*rows.columns, F.get(candidates, 0).alias("_found"))
        )

    def search_tree(probe_df: DataFrame, level: int) -> DataFrame:
        block_id = F.shiftright(F.shiftright("row_no", BLOCK_BITS * level), BLOCK_BITS)
        local_df = probe_block(probe_df, level, block_id)
        is_found = F.col("_found").isNotNull()
        if level == len(levels) - 1:
            return local_df
        local_df = local_df.checkpoint()
        parent_df = search_tree(local_df.filter(~is_found), level + 1)
        return local_df.filter(is_found).union(
            probe_block(parent_df, level, F.col("_found.place"))
        )

    return search_tree(rows, 0).withColumn(name, F.col("_found.value")).drop("_found")
