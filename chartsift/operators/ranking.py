"""Row numbering and top-k operators that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from chartsift.runtime import checkpoint

# For rank limits up to this threshold, Spark applies a window group limit before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1, globally or within each ``per`` group.

    ``order_by`` must break every tie. Rows are range-partitioned, so a large group spans many tasks;
    a row's number is its position in its partition plus the group's row count in earlier partitions.
    Without ``per`` the result stays sorted, both across and within partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*per, *order_by)
        .sortWithinPartitions(*per, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*per) if per else lit(0))
    window = Window.partitionBy("_group").orderBy("_part")
    offsets = (
        partitioned.groupBy("_group", "_part")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_group",
            "_part",
            (F.sum("_rows").over(window) - col("_rows") - col("_first")).alias(
                "_shift"
            ),
        )
    )
    # Without groups there is one offset per partition, and a broadcast join preserves the row order.
    with_offsets = partitioned.join(
        offsets if per else broadcast(offsets), ["_group", "_part"]
    )
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift") + 1).alias(output_col)
    )


def with_running_total(
    df: DataFrame, value_col: str, order_by: str, output_col: str, per: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` within each group. ``order_by`` must have no ties.

    As in ``number_rows``, each task sums only its own partition and adds the totals of the preceding ones.
    """
    partitioned = checkpoint(
        df.repartitionByRange(per, order_by).withColumn("_part", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_group", struct(per))
    preceding_total = F.sum("_total").over(
        Window.partitionBy("_group").orderBy("_part")
    ) - col("_total")
    offsets = (
        partitioned.groupBy("_group", "_part")
        .agg(F.sum(value_col).alias("_total"))
        .withColumn("_start", preceding_total)
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy("_group", "_part").orderBy(order_by)
    )
    return partitioned.join(offsets, ["_group", "_part"]).select(
        *df.columns, (col("_start") + local_total).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    per: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``."""
    if limit <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        )
    else:
        ranked = number_rows(df, order_by, output_col, per)
    return ranked.where(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("int")
    )
