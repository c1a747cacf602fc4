"""Skewed key detection and salted joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import broadcast_if_small_or_none, collect_if_small
from shelfcast.schema import PAIR_KEYS

MAX_TARGETS_PER_LANE = 10_000
SALT_BUCKETS_PER_PARTITION = 4


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return a lookup of ``n_rows`` for keys with over ``threshold`` rows, or None if none exist."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return broadcast_if_small_or_none(
        key_counts.where(f"n_rows > {threshold}").dropna()
    )


def join_to_targets(targets: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join tables that have one row per item, or per pair, to the targets.

    Any number of targets may share a pair. Adaptive query execution cannot split a skewed join when
    the other side comes directly from an aggregation, so the targets of each skewed item are salted
    here, and that item's rows on the other side are replicated to every salt bucket.
    """
    skewed_items = find_skewed_keys(targets, ["item_id"], MAX_TARGETS_PER_LANE)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if skewed_items is None:
            return df
        bucket_counts = skewed_items.selectExpr(
            "item_id", f"ceil(n_rows / {MAX_TARGETS_PER_LANE}) as _lanes"
        )
        df = df.join(bucket_counts, "item_id", "left").fillna(1, "_lanes")
        return df.withColumn("_lane", F.expr(salt_expr)).drop("_lanes")

    joined = add_salt(targets, "pmod(xxhash64(id), _lanes)")
    for table in tables:
        table = add_salt(table, "explode(sequence(0, _lanes - 1))")
        joined = joined.join(
            table,
            [key for key in (*PAIR_KEYS, "_lane") if key in table.columns],
            "left",
        )
    return joined.drop("_lane")


def build_assortment(
    items: DataFrame, shops: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Cross join items and shops within each group of matching ``join_keys``.

    If the shops table is measured to be small, it is broadcast and the items are not shuffled.
    Otherwise, items are salted into several buckets per shuffle partition and shops are replicated
    to every bucket, which spreads the work across all tasks.
    """
    spark = shops.sparkSession
    shop_rows = collect_if_small(shops)
    if shop_rows is None:
        num_buckets = SALT_BUCKETS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
    else:
        num_buckets = 1
        shops = F.broadcast(spark.createDataFrame(shop_rows, shops.schema))
    shops = shops.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {num_buckets - 1}))")
    )
    items = items.withColumn("_lane", F.expr(f"pmod(hash(item_id), {num_buckets})"))
    return items.join(shops, [*join_keys, "_lane"]).drop("_lane")
