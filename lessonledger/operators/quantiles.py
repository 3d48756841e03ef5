"""Approximate weighted quantiles, since Spark's built-in sketch does not support weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64


def approx_weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 500,
) -> DataFrame:
    """Return each group's total weight and one column per entry in ``quantiles``.

    Each estimate is an observed value with a rank error below ``1 / accuracy`` of the total weight.
    A group's distinct values are hash-partitioned, and each partition is compressed to at most
    ``accuracy`` values before merging, so no task sorts an entire group.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_sum = F.sum(weight_col)
    part_window = Window.partitionBy(*by, "_part")
    group_window = Window.partitionBy(*by)
    preceding_share = (
        weight_sum.over(part_window.orderBy(value_col)) - col(weight_col)
    ) / weight_sum.over(part_window)
    estimates = [
        F.min(when(col("_share") >= quantile, col(value_col))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        df.groupBy(*by, value_col)
        .agg(weight_sum.alias(weight_col))
        .withColumn("_part", pmod(xxhash64(value_col), lit(num_partitions)))
        .withColumn("_step", floor(preceding_share * accuracy))
        .groupBy(*by, "_part", "_step")
        .agg(F.max(value_col).alias(value_col), weight_sum.alias(weight_col))
        .withColumn(
            "_share",
            weight_sum.over(group_window.orderBy(value_col))
            / weight_sum.over(group_window),
        )
        .groupBy(*by)
        .agg(weight_sum.alias(weight_col), *estimates)
    )
