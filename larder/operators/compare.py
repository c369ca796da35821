"""DataFrame comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import union_by_name


def result_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, with ``side`` set to 'left_only' or 'right_only'.

    Columns are matched by position and take their names from ``left``. Row order and duplicates are
    ignored, and the comparison is null-safe. A single aggregation computes both directions.
    """
    if len(left.columns) != len(right.columns):
        raise ValueError(
            f"Cannot compare a result of {len(left.columns)} columns with one of {len(right.columns)}"
        )
    positional_cols = [f"_{position}" for position in range(len(left.columns))]
    combined = union_by_name(
        df.toDF(*positional_cols).withColumn("is_left", F.lit(is_left))
        for df, is_left in ((left, True), (right, False))
    )
    return (
        combined.groupBy(*positional_cols)
        .agg(
            F.bool_and("is_left").alias("only_left"),
            F.bool_or("is_left").alias("in_left"),
        )
        .where(F.col("only_left") | ~F.col("in_left"))
        .select(
            F.when(F.col("only_left"), "left_only").otherwise("right_only"),
            *positional_cols,
        )
        .toDF("side", *left.columns)
    )
