"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) handles most skewed joins, but it can't split the right side of a
left join and doesn't run in stateful streaming queries. Those joins are salted on hot keys only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.grouping import known

SALT_COL = "_salt"
# A key with fewer rows than this is cheap for one task, regardless of its share of the table.
HOT_KEY_ROWS_SETTING = "spark.orderlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null keys with more rows than an average shuffle partition, largest first.

    There can't be more hot keys than partitions. This runs one job to count a sample of the key
    column. The output only affects data distribution, so sampling errors don't change results.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(_SAMPLED_ROWS / min_rows, 1.0)
    key_counts = (
        known(rows.select(key), key).sample(fraction, seed=0).rollup(key).count()
    )
    frequent_keys = key_counts.filter(F.col("count") >= min_rows * fraction)
    top_counts = dict(
        frequent_keys.orderBy(F.desc("count"), key).head(num_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return [
        value
        for value, count in top_counts.items()
        if count * num_partitions > sample_size
    ]


def find_keys_to_salt(table: DataFrame, key: str) -> list:
    """Run :func:`find_hot_keys` on a stored table, or return no keys if it fits one partition."""
    return find_hot_keys(table, key) if table.rdd.getNumPartitions() > 1 else []


def salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_col: str = SALT_COL,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a join, for use as an additional join key.

    Hot key rows in ``skewed_df`` are salted by input partition, and those in ``other_df`` are
    replicated for every salt. Salts don't depend on randomness or row order, so a task retried
    after executor loss assigns every row the same salt.
    """
    num_salts = get_shuffle_partitions(skewed_df.sparkSession)
    is_hot = F.col(key).isin(*hot_keys)
    partition_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return skewed_df.withColumn(salt_col, partition_salt), other_df.withColumn(
        salt_col, all_salts
    )


def forget_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Wrap ``key`` in a no-op expression to hide the existing partitioning from the planner.

    AQE won't split a hot key if that would break a partitioning that the join shares with an
    upstream or downstream operator.
    """
    return rows.withColumn(key, F.expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END"))
