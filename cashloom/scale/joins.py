"""DataFrame union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.scale.pieces import target_piece_count

# Maximum number of keys that ``prefilter`` broadcasts (tens of megabytes as a hash table).
MAX_FILTER_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream
    step relies on the join's partitioning. Joining rows to their own per-key totals meets
    neither condition. A null-safe comparison partitions on different expressions than the raw
    keys, which forces separate shuffles. Unlike in a regular join, null keys match each other.
    """
    right_keys = {key: f"_right_{key}" for key in join_keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), [*key_conditions, *conditions], how
    )
    return joined_df.drop(*right_keys.values())


def salted_join_totals(
    rows: DataFrame,
    totals_df: DataFrame,
    join_keys: Sequence[str],
    count: str,
    row_id_col: str,
) -> DataFrame:
    """Join rows to the materialized ``totals_df``, whose ``count`` column holds rows per key.

    Keys that exceed the target partition size are salted by ``row_id_col`` without relying on AQE
    skew detection. There are fewer hot keys than partitions, which bounds the broadcast size.
    """
    join_keys, (total_rows,) = list(join_keys), totals_df.agg(F.sum(count)).first()
    rows_per_partition = (total_rows or 0) // target_piece_count(rows.sparkSession) + 1
    totals_df = totals_df.withColumn(
        "_salts", F.ceil(F.col(count) / rows_per_partition)
    )
    hot_keys_df = F.broadcast(
        totals_df.where(F.col("_salts") > 1).select(*join_keys, "_salts")
    )
    salt = F.coalesce(F.pmod(F.xxhash64(row_id_col), F.col("_salts")), F.lit(0))
    salted_df = (
        rows.join(hot_keys_df, join_keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_df = totals_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt", "_salts")


def prefilter(rows: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Filter out rows that match none of ``key_dfs`` before any shuffle.

    Each key DataFrame must contain only numeric columns that also exist in ``rows``. The keys are
    counted first; if any set is too large to broadcast, all rows are returned and filtering is
    left to the downstream joins.
    """
    if any(keys_df.count() > MAX_FILTER_KEYS for keys_df in key_dfs):
        return rows
    flag_cols = [f"_wanted_{i}" for i in range(len(key_dfs))]
    flagged_df = rows
    for keys_df, flag_col in zip(key_dfs, flag_cols, strict=True):
        broadcast_keys_df = F.broadcast(
            keys_df.distinct().withColumn(flag_col, F.lit(True))
        )
        flagged_df = flagged_df.join(broadcast_keys_df, keys_df.columns, "left")
    return flagged_df.where(F.coalesce(*flag_cols)).select(rows.columns)
