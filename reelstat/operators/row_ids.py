"""Dense row numbering without a single-task global window.

``row_number()`` over an unpartitioned window sends every row to one task. Here
rows are cut into blocks, each block is numbered by a partitioned window, and
block sizes are summed up in two levels: within groups of neighbouring blocks,
then over the groups. A single task sees one row for each group only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_BLOCK = "__block"
_LOCAL = "__local"
_OFFSET = "__offset"
_GROUP = "__group"
BLOCKS_PER_GROUP = 4096


def _before(window: WindowSpec) -> Column:
    """Rows counted before the current row of a window over counts."""
    return F.coalesce(F.sum("__n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def dense_row_ids(
    df: DataFrame,
    id_col: str,
    order_cols: list[str | Column],
    block_of: Column,
) -> DataFrame:
    """Add ``id_col`` = 1, 2, 3, ... following ``block_of`` then ``order_cols``.

    ``block_of`` must be non-decreasing along the wanted order (for ordered ids)
    or any deterministic expression (when any assignment will do). Block sizes
    bound the work of one window task, so they must not be skewed; callers
    derive blocks from a position range or from a hash of the row.
    The table of block offsets holds one row per block; it is joined back on
    the block, which the numbered rows are already partitioned by, so only
    the small offsets table moves (the optimizer broadcasts it when small).
    """
    blocked = df.withColumn(_BLOCK, block_of)
    group = F.floor(F.col(_BLOCK) / BLOCKS_PER_GROUP)
    sizes = blocked.groupBy(_BLOCK).agg(F.count(F.lit(1)).alias("__n")).withColumn(_GROUP, group)
    groups = sizes.groupBy(_GROUP).agg(F.sum("__n").alias("__n"))
    groups = groups.select(_GROUP, _before(Window.orderBy(_GROUP)).alias("__start"))
    inside = sizes.select(_BLOCK, _GROUP, _before(Window.partitionBy(_GROUP).orderBy(_BLOCK)).alias("__within"))
    offsets = inside.join(groups, _GROUP).select(_BLOCK, (F.col("__start") + F.col("__within")).alias(_OFFSET))
    local = blocked.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_BLOCK).orderBy(*order_cols))
    )
    return (
        local.join(offsets, _BLOCK)
        .withColumn(id_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint"))
        .drop(_BLOCK, _LOCAL, _OFFSET)
    )


def position_blocks(position: str, rows_per_block: int) -> Column:
    """Blocks of consecutive positions; at most ``rows_per_block`` rows each when positions are unique."""
    return F.floor(F.col(position) / F.lit(rows_per_block)).cast("bigint")


def hash_blocks(cols: list[str], blocks: int) -> Column:
    """Deterministic, evenly filled blocks from a hash of whole rows."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(blocks)).cast("bigint")


def file_order_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Number freshly read file rows 1, 2, 3, ... in file order.

    A scan orders its splits by size, not by position. Inside one split, though,
    ``monotonically_increasing_id`` counts its rows one by one, so a row's
    number is the count of all rows in earlier splits plus its place in its own.
    Only the table of splits is shuffled and sent to the tasks, no row is.
    Should the file be split otherwise when its rows are read after that table,
    the job fails.
    """
    split = ["__path", "__start", "__task"]
    keyed = df.select(
        "*",
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__mono"),
    ).withColumn("__task", F.shiftright("__mono", 33))
    sizes = keyed.groupBy(*split).agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first"))
    paths = sizes.groupBy("__path").agg(F.sum("__n").alias("__n"))
    paths = paths.select("__path", _before(Window.orderBy("__path")).alias("__earlier"))
    within = _before(Window.partitionBy("__path").orderBy("__start"))
    offsets = sizes.select(*split, "__first", within.alias("__within")).join(paths, "__path")
    offsets = offsets.select(*split, (F.col("__earlier") + F.col("__within") - F.col("__first") + 1).alias(_OFFSET))
    changed = F.raise_error(F.lit("the files were split differently while their rows were numbered"))
    return (
        keyed.join(F.broadcast(offsets), split, "left")
        .withColumn(id_col, (F.coalesce(F.col(_OFFSET), changed.cast("bigint")) + F.col("__mono")).cast("bigint"))
        .drop(*split, "__mono", _OFFSET)
    )
