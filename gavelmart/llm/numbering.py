"""Global row numbering in a given order, without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from gavelmart.functions.arrays import long_array
from gavelmart.sources.scratch import materialize_with_cleanup

# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with zero-based row numbers in a new `output_col`, along with the row count.

    Rows are ordered by `order_by` with nulls last. Ties get consecutive numbers in arbitrary order
    and may span partitions. Rows are range-partitioned, sorted and materialized so that executor
    loss can't change the numbering. One count per partition is collected to the driver.
    """
    data_cols = [f"column_{i}" for i in range(len(df.columns))]
    key_cols = [f"key_{i}" for i in range(len(order_by) + 1)]
    sort_order = [asc_nulls_last(key) for key in key_cols]
    sorted_df = (
        df.select("*", *order_by, spark_partition_id())
        .toDF(*data_cols, *key_cols)
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select(*data_cols, monotonically_increasing_id().alias("place"))
    )
    materialized_df = materialize_with_cleanup(df.sparkSession, lambda: sorted_df)

    partition_id = shiftright("place", _ROW_BITS).cast("int")
    local_index = col("place") % 2**_ROW_BITS
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    row_number = get(long_array(offsets), partition_id) + local_index
    return materialized_df.select(*data_cols, row_number).toDF(
        *df.columns, output_col
    ), sum(partition_sizes.values())
