"""Row replication that avoids task skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from roadlake.session import get_shuffle_partitions

_COPIES_PER_BATCH = 4096


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, adding a zero-based ``copy`` index.

    Rows with small counts are exploded without a shuffle. Larger counts are first split into
    batches and repartitioned across tasks. The input is scanned twice, so pass a materialized or
    already shuffled DataFrame.
    """
    count = col(count_col).cast("long")
    batch_start = col("_first")
    low_count_df = df.filter(count.between(1, _COPIES_PER_BATCH)).withColumn(
        "_first", lit(0).cast("long")
    )
    high_count_df = (
        df.filter(count > _COPIES_PER_BATCH)
        .withColumn(
            "_first", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_BATCH)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), count_col, "_first")
    )
    copy_indices = sequence(
        batch_start, least(batch_start + _COPIES_PER_BATCH, count) - 1
    )
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn("copy", explode(copy_indices))
        .drop(count_col, "_first")
    )
