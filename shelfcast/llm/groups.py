"""Compute per-key aggregates and join them back to their rows, using salting to handle skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import checkpoint_to_parquet

LANE_ROWS = 1_000
MAX_SALT_BUCKETS = 1 << 16
# Caps the broadcast size. Any group beyond this limit has under 1 / MAX_SALTED_GROUPS of the rows.
MAX_SALTED_GROUPS = 100_000


def aggregate_by_key(
    df: DataFrame, key: str, min_rows: int = 1, **aggregates: Column
) -> DataFrame:
    """Compute and checkpoint ``n_rows`` and the aggregates for keys with at least ``min_rows``."""
    agg_cols = (col.alias(name) for name, col in aggregates.items())
    summary_df = df.groupBy(key).agg(F.count("*").alias("n_rows"), *agg_cols)
    return checkpoint_to_parquet(
        summary_df.where(F.col("n_rows") >= min_rows), f"{key}-summary"
    )


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    key: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, whose ``n_rows`` is that key's row count.

    Rows with a skewed key are spread across salt buckets by a hash of ``salt``, and the key's
    summary row is replicated to every bucket.
    """
    skewed_keys = (
        summary_df.where(F.col("n_rows") > LANE_ROWS)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_SALTED_GROUPS)
        .selectExpr(
            key, f"least(ceil(n_rows / {LANE_ROWS}), {MAX_SALT_BUCKETS}) as _lanes"
        )
    )

    def add_salt_bucket(side_df: DataFrame, bucket: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(skewed_keys), key, "left")
            .withColumn("_lane", bucket)
            .drop("_lanes")
        )

    n_buckets = F.coalesce("_lanes", F.lit(1))
    salted_df = add_salt_bucket(df, F.pmod(F.xxhash64(salt), n_buckets))
    replicated_df = add_salt_bucket(
        summary_df, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")
