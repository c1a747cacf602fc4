"""Selective joins that use a broadcast or a Bloom filter to avoid shuffling unmatched rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import lookups
from shelfcast.sources.scratch import materialize

# With four bits set per key, this gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
# Caps the broadcast filter at 128 MiB. Exceeding its capacity only raises the false positive rate.
MAX_PAGES = 1 << 20
_PAGE_WORDS = 16


def broadcast_or_bloom_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, semi or left join ``df`` to a materialized table of numeric and boolean columns.

    ``lookup_df`` is broadcast if it is small enough. Otherwise a Bloom filter of its keys is
    broadcast to pre-filter ``df`` before the exact join. Join keys must have the same types on
    both sides.
    """
    n_keys = lookup_df.count()
    if n_keys <= lookups.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)

    n_pages = min(math.ceil(n_keys * BITS_PER_KEY / (64 * _PAGE_WORDS)), MAX_PAGES)
    key_hash = f"xxhash64({', '.join(keys)})"
    page_index = f"shiftrightunsigned({key_hash}, 28) % {n_pages}"
    word_index = f"int(shiftrightunsigned({key_hash}, 24) % {_PAGE_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12, 18)
    )
    word_aggs = (
        F.expr(f"bit_or(if(word = {n}, mask, 0L))") for n in range(_PAGE_WORDS)
    )
    pages_df = lookup_df.selectExpr(
        f"{page_index} as _page", f"{word_index} as word", f"{mask} as mask"
    )
    pages_df = pages_df.groupBy("_page").agg(F.array(*word_aggs).alias("_words"))
    bloom_df = F.broadcast(materialize(pages_df, "bloom-filter"))

    might_contain = F.expr(
        f"_page = {page_index} and (~_words[{word_index}] & ({mask})) <=> 0"
    )
    joined_df = df.join(bloom_df, might_contain, "left_semi").join(
        lookup_df, list(keys), how
    )
    if how != "left":
        return joined_df
    return joined_df.unionByName(
        df.join(bloom_df, might_contain, "left_anti"), allowMissingColumns=True
    )
