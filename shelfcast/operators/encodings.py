"""Target encodings: replace each key value with a mean label of the rows that share it.

Every method is a ratio of label sums to row counts, taken over the whole grid, the row's fold, or
the preceding rows. A single value of a *skewed* key, such as a category, can cover much of the
grid, so its totals never come from a window over all of its rows. Instead, the grid is
pre-aggregated by key and slice (fold, period or block), and the windows run over those aggregates.
An item has at most one row per shop and month, and the grid is partitioned by item when there are
few shops, so in that case item totals use plain windows.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import sql_double
from shelfcast.operators.grid import Grid
from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.ordering import contiguous_fold
from shelfcast.operators.skew import join_to_targets
from shelfcast.schema import LABEL, PERIOD, SHOP_MONTH_KEYS
from shelfcast.sources.scratch import materialize

ENCODING_KEYS = {
    "shop": "shop_id",
    "item": "item_id",
    "category": "item_category_id",
    "group": "group_code",
}
NUM_FOLDS = 5
# Weight of the prior (the global mean label) in a smoothed encoding, as a pseudo-count of rows.
SMOOTHING = 100
# Tolerance for treating correlations as tied and encoded values as constant.
CORRELATION_TIE_TOLERANCE = 1e-12

# SQL template per method, over the totals for the row's key value. Earlier methods win ties.
ENCODING_FORMULAS = {
    "kfold": "try_divide({key}_sum - {key}_sum_in_fold, {key}_n - {key}_n_in_fold)",
    "loo": "try_divide({key}_sum - {label}, {key}_n - 1)",
    "smooth": "({key}_sum + {smoothing} * {mean}) / ({key}_n + {smoothing})",
    "expanding": "try_divide({key}_sum_before, {key}_n_before)",
}

# Window spec fragments, appended to ``partition by KEY``.
_ALL_ROWS = ""
_SAME_FOLD = ", fold"
_FOLD_WINDOWS = {"": _ALL_ROWS, "_in_fold": _SAME_FOLD}
_EARLIER_PERIODS = (
    f" order by {PERIOD} range between unbounded preceding and 1 preceding"
)
_EARLIER_ROWS = " order by {} rows between unbounded preceding and 1 preceding"


class EncodingScore(NamedTuple):
    """Correlation with the label for one key and encoding method."""

    key_name: str
    method: str
    correlation: float | None
    is_best: bool


ENCODING_SCORE_DDL = (
    "key_name string, method string, correlation double, is_best boolean"
)


def aggregate_key_totals(
    rows: DataFrame,
    keys: Mapping[str, str],
    by: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate ``n_rows`` and ``label_sum`` by ``key_name`` and ``key_value`` in a single pass."""
    # Unlike ``unpivot``, ``stack`` preserves the input partitioning.
    stack_args = ", ".join(
        f"'{name}', bigint({column})" for name, column in keys.items()
    )
    return (
        rows.selectExpr(
            *by, LABEL, f"stack({len(keys)}, {stack_args}) as (key_name, key_value)"
        )
        .groupBy("key_name", "key_value", *by)
        .agg(F.count("*").alias("n_rows"), F.sum(LABEL).alias("label_sum"), *extra_aggs)
    )


def compute_label_stats(rows: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Return the output of ``aggregate_key_totals`` with a ``label_mean`` column added."""
    return aggregate_key_totals(rows, keys).selectExpr(
        "*", "label_sum / n_rows as label_mean"
    )


def with_key_means(targets: DataFrame, grid: Grid) -> DataFrame:
    """Add ``KEY_mean`` for each key: its mean label in the grid, or null for an unseen value."""
    item_means = grid.rows.groupBy("item_id").agg(F.avg(LABEL).alias("item_mean"))
    keys = {key: column for key, column in ENCODING_KEYS.items() if key != "item"}
    key_means = compute_label_stats(grid.rows, keys).selectExpr(
        "key_name", "key_value", "label_mean as mean"
    )
    return _join_per_key(
        join_to_targets(targets, grid.groups, item_means), key_means, keys, by=[]
    )


def encode(
    grid: Grid,
    methods: Sequence[str] = tuple(ENCODING_FORMULAS),
    folds: int = NUM_FOLDS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return the grid rows with a ``KEY_METHOD`` column per key and method, plus ``fold`` if used.

    An encoding falls back to the global mean label when it has no rows to average.
    """
    if unknown := set(methods) - set(ENCODING_FORMULAS):
        raise ValueError(f"unknown encoding methods: {sorted(unknown)}")
    rows, windows, slice_columns = grid.rows, {"": _ALL_ROWS}, []
    if "kfold" in methods or "expanding" in methods:
        fold = contiguous_fold("row_index", grid.n_rows, folds)
        rows = grid.numbered_rows.withColumn("fold", fold)
        windows, slice_columns = _FOLD_WINDOWS, ["fold"]
    skewed_keys = _find_skewed_keys(grid)
    totals = _aggregate_slice_totals(rows, skewed_keys, windows, slice_columns)
    if "expanding" in methods:
        # Folds follow the row order, so all item windows can share one sort.
        windows = {"_before": _EARLIER_ROWS.format("fold, row_index")} | windows
    range_columns = [column for column in grid.range_columns if column in rows.columns]
    rows = _with_unskewed_totals(rows, skewed_keys, windows, range_columns)
    if "expanding" in methods:
        rows = _with_running_totals(rows, skewed_keys, grid)
    if set(methods) != {"expanding"}:
        rows = _join_per_key(rows, totals, skewed_keys, slice_columns)
    encoding_exprs = (
        f"{_build_encoding_sql(key, method, grid, smoothing)} as {key}_{method}"
        for key in ENCODING_KEYS
        for method in methods
    )
    return rows.selectExpr(
        *grid.columns, *range_columns, *slice_columns, *encoding_exprs
    )


def _build_encoding_sql(
    key: str, method: str, grid: Grid, smoothing: float = SMOOTHING
) -> str:
    mean = sql_double(grid.label_mean)
    format_args = {
        "key": key,
        "label": LABEL,
        "mean": mean,
        "smoothing": sql_double(smoothing),
    }
    return f"coalesce({ENCODING_FORMULAS[method].format(**format_args)}, {mean})"


def encode_past_only(grid: Grid, smoothing: float = SMOOTHING) -> DataFrame:
    """Return the grid rows with a smoothed ``KEY_enc`` computed from earlier periods only.

    The encodings are null in the first period.
    """
    cumulative_counts = accumulate(month.n_rows for month in grid.months)
    cumulative_sums = accumulate(month.label_sum for month in grid.months)
    prior_means = ", ".join(
        f"{month.period}, {sql_double(total / n)}"
        for month, total, n in zip(grid.months[1:], cumulative_sums, cumulative_counts)
    )
    format_args = {
        "mean": f"try_element_at(cast(map({prior_means}) as map<int, double>), {PERIOD})",
        "smoothing": sql_double(smoothing),
    }
    skewed_keys = _find_skewed_keys(grid)
    windows = {"": _EARLIER_PERIODS}
    totals = _aggregate_slice_totals(grid.rows, skewed_keys, windows, [PERIOD])
    rows = _with_unskewed_totals(grid.rows, skewed_keys, windows)
    return _join_per_key(rows, totals, skewed_keys, [PERIOD]).selectExpr(
        *grid.columns,
        *(
            f"{ENCODING_FORMULAS['smooth'].format(key=key, **format_args)} as {key}_enc"
            for key in ENCODING_KEYS
        ),
    )


def score_encodings(grid: Grid) -> list[EncodingScore]:
    """Score each key and method by correlation with the label; the highest signed value is best."""
    expanding_df = encode(grid, ["expanding"])
    rows = grid.numbered_rows.withColumn(
        "fold", contiguous_fold("row_index", grid.n_rows, NUM_FOLDS)
    )
    return _compute_scores(grid, expanding_df, _aggregate_fold_totals(rows))


def encode_best(grid: Grid) -> tuple[DataFrame, list[EncodingScore]]:
    """Return the grid rows with each key's best encoding as ``KEY_enc``, along with all scores.

    The rows are partitioned by item. Only the expanding encodings depend on row order, so only they
    are materialized. The other methods are scored from totals per key value and fold, and are
    computed per row only when selected. A range-partitioned grid is recomputed rather than
    materialized or shuffled, and its rows keep the ``range_columns``.
    """
    expanding_df = partitioned_df = encode(grid, ["expanding"])
    if not grid.range_columns:
        expanding_df = materialize(expanding_df, "expanding-encodings")
        partitioned_df = grid.spread(expanding_df)
    totals = materialize(_aggregate_fold_totals(expanding_df), "fold-totals")
    scores = _compute_scores(grid, expanding_df, totals)
    best_methods = {score.key_name: score.method for score in scores if score.is_best}

    skewed_keys = _find_skewed_keys(grid)
    join_keys = {
        key: column
        for key, column in skewed_keys.items()
        if best_methods[key] != "expanding"
    }
    rows = _with_unskewed_totals(
        partitioned_df, skewed_keys, _FOLD_WINDOWS, grid.range_columns
    )
    rows = _join_per_key(
        rows, totals.where(F.col("key_name").isin([*join_keys])), join_keys, ["fold"]
    )
    precomputed = {
        key: f"{key}_expanding"
        for key in ENCODING_KEYS
        if best_methods[key] == "expanding"
    }
    best_exprs = (
        f"{precomputed.get(key) or _build_encoding_sql(key, best_methods[key], grid)} as {key}_enc"
        for key in ENCODING_KEYS
    )
    return rows.selectExpr(*grid.columns, *grid.range_columns, *best_exprs), scores


def _aggregate_fold_totals(rows: DataFrame) -> DataFrame:
    """Compute in-fold and overall totals, plus the sum of squared labels, by key value and fold."""
    sum_squares = F.expr(f"sum({LABEL} * {LABEL}) as squares_in_fold")
    total_exprs = _window_totals_sql(
        "key_name, key_value", _FOLD_WINDOWS, "n_rows", "label_sum"
    )
    return aggregate_key_totals(rows, ENCODING_KEYS, ["fold"], sum_squares).selectExpr(
        "key_name", "key_value", "fold", "squares_in_fold", *total_exprs
    )


def _compute_scores(
    grid: Grid, expanding_df: DataFrame, totals: DataFrame
) -> list[EncodingScore]:
    """Compute each encoding's Pearson correlation with the label from sums of products.

    Spark's ``corr`` is not used because it raises on a constant column. The label and encodings are
    first centred on the mean label to avoid catastrophic cancellation.
    """
    n, mean = grid.n_rows, sql_double(grid.label_mean)
    expanding_sums = expanding_df.selectExpr(
        *(
            _product_sums_sql(f"({key}_expanding - {mean})", f"({LABEL} - {mean})")
            for key in ENCODING_KEYS
        )
    ).first()
    sums_by_key = {
        row.key_name: row for row in _product_sums_from_totals(grid, totals).collect()
    }

    def compute_correlation(key: str, method: str) -> float | None:
        if not n or not (label_sum_squares := sums_by_key[key].label[1]):
            return None
        sums = (
            expanding_sums[list(ENCODING_KEYS).index(key)]
            if method == "expanding"
            else sums_by_key[key][method]
        )
        total, sum_squares, sum_products = sums
        sum_sq_dev = sum_squares - total**2 / n
        return (
            sum_products / math.sqrt(sum_sq_dev * label_sum_squares)
            if sum_sq_dev > n * CORRELATION_TIE_TOLERANCE**2
            else None
        )

    scores = []
    for key in ENCODING_KEYS:
        correlations = {
            method: compute_correlation(key, method) for method in ENCODING_FORMULAS
        }
        best_method = _select_best_method(correlations)
        scores += [
            EncodingScore(key, method, r, method == best_method)
            for method, r in correlations.items()
        ]
    return scores


def _product_sums_from_totals(grid: Grid, totals: DataFrame) -> DataFrame:
    """Evaluate ``_product_sums_sql`` per key for the label and each order-independent method.

    Within a key value and fold, such an encoding is linear in the row's own label. Its sums can
    therefore be derived from its value at the group's mean label, its slope, and the labels' sum of
    squared deviations (``scatter``).
    """
    mean = sql_double(grid.label_mean)
    fold_stats = totals.selectExpr(
        "key_name",
        *(f"{name} as own_{name}" for name in ("n", "sum", "n_in_fold", "sum_in_fold")),
        f"sum_in_fold / n_in_fold as {LABEL}",
        "squares_in_fold - sum_in_fold / n_in_fold * sum_in_fold as scatter",
    )
    linear_terms = {
        "label": (LABEL, "1"),
        "kfold": (_build_encoding_sql("own", "kfold", grid), "0"),
        "loo": (
            _build_encoding_sql("own", "loo", grid),
            "coalesce(try_divide(-1, own_n - 1), 0)",
        ),
        "smooth": (_build_encoding_sql("own", "smooth", grid), "0"),
    }
    centred_label = f"({LABEL} - {mean})"
    sum_exprs = {
        name: _product_sums_sql(
            f"({value} - {mean})", centred_label, "own_n_in_fold", slope, "scatter"
        )
        for name, (value, slope) in linear_terms.items()
    }
    return fold_stats.groupBy("key_name").agg(
        *(F.expr(f"{sql} as {name}") for name, sql in sum_exprs.items())
    )


def _product_sums_sql(
    value: str, label: str, n: str = "1", slope: str = "0", sum_sq_dev: str = "0"
) -> str:
    """Build SQL for the sums of an encoding, its square, and its product with the label."""
    return (
        f"array(sum({n} * {value}), sum({n} * {value} * {value} + {slope} * {slope} * {sum_sq_dev}),"
        f" sum({n} * {value} * {label} + {slope} * {sum_sq_dev}))"
    )


def select_encodings(
    encoded_df: DataFrame, method_by_key: Mapping[str, str]
) -> DataFrame:
    """Rename each key's selected encoding to ``KEY_enc`` and drop the others."""
    renamed_df = encoded_df.withColumnsRenamed(
        {f"{key}_{m}": f"{key}_enc" for key, m in method_by_key.items()}
    )
    return renamed_df.drop(
        *(f"{key}_{method}" for key in ENCODING_KEYS for method in ENCODING_FORMULAS)
    )


def _find_skewed_keys(grid: Grid) -> dict[str, str]:
    """Return the keys for which a single value may have too many rows for one task."""
    return {
        key: column
        for key, column in ENCODING_KEYS.items()
        if key != "item" or not grid.has_few_shops
    }


def _window_totals_sql(
    partition_by: str,
    windows: Mapping[str, str],
    count_expr: str,
    label_expr: str,
    prefix: str = "",
) -> list[str]:
    """Build SQL for the row count ``n`` and label ``sum`` over each window, named by its suffix."""
    return [
        f"coalesce(sum({expr}) over (partition by {partition_by}{window}), 0) as {prefix}{name}{suffix}"
        for suffix, window in windows.items()
        for name, expr in (("n", count_expr), ("sum", label_expr))
    ]


def _with_unskewed_totals(
    rows: DataFrame,
    skewed_keys: Mapping[str, str],
    windows: Mapping[str, str],
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Add totals for the unskewed keys, using windows directly over the rows."""
    for key in ENCODING_KEYS.keys() - skewed_keys.keys():
        partition_by = ", ".join([ENCODING_KEYS[key], *partition_columns])
        rows = rows.selectExpr(
            "*", *_window_totals_sql(partition_by, windows, "1", LABEL, f"{key}_")
        )
    return rows


def _aggregate_slice_totals(
    rows: DataFrame,
    keys: Mapping[str, str],
    windows: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Return one row per key value and ``by`` slice, with the value's totals over each window."""
    total_exprs = _window_totals_sql(
        "key_name, key_value", windows, "n_rows", "label_sum"
    )
    return aggregate_key_totals(rows, keys, by).selectExpr(
        "key_name", "key_value", *by, *total_exprs
    )


def _with_running_totals(
    rows: DataFrame, keys: Mapping[str, str], grid: Grid
) -> DataFrame:
    """Add each key's running totals over all preceding rows, shuffling the grid at most once.

    Each task processes blocks of consecutive rows. Every block is preceded by one offset row per
    key value, holding the totals of all earlier blocks, so no join or broadcast is needed.
    """
    add_offsets = (
        _add_block_offsets_in_place
        if grid.range_columns
        else _repartition_with_block_offsets
    )
    blocks_df, block_key = add_offsets(rows, keys, grid)
    windows = {
        "_before": f", {block_key}" + _EARLIER_ROWS.format("row_index nulls first")
    }
    for key, column in keys.items():
        count_expr = f"if(key_name = '{key}', n_carried, int(key_name is null))"
        label_expr = f"if(key_name = '{key}', sum_carried, {LABEL})"
        partition_by = f"coalesce(key_value, {column})"
        blocks_df = blocks_df.selectExpr(
            "*",
            *_window_totals_sql(
                partition_by, windows, count_expr, label_expr, f"{key}_"
            ),
        )
    return blocks_df.where("key_name is null")


def _repartition_with_block_offsets(
    rows: DataFrame, keys: Mapping[str, str], grid: Grid
) -> tuple[DataFrame, str]:
    """Return the rows repartitioned into equal blocks with offset rows, and the block key."""
    block_size = max(1, math.ceil(grid.n_rows / grid.tasks))
    rows = rows.withColumn("block", F.expr(f"int(row_index div {block_size})"))
    offsets = _aggregate_slice_totals(
        rows, keys, {"_carried": _EARLIER_ROWS.format("block")}, ["block"]
    )
    blocks_df = rows.unionByName(offsets, allowMissingColumns=True)
    return blocks_df.repartitionById(grid.tasks, "block"), "block"


def _add_block_offsets_in_place(
    rows: DataFrame, keys: Mapping[str, str], grid: Grid
) -> tuple[DataFrame, str]:
    """Return the rows with offset rows added, and the block key, without shuffling the grid.

    An item range's rows for one shop and period are consecutive, so only offset rows are shuffled.
    """
    by = [*SHOP_MONTH_KEYS, *grid.range_columns]
    block_key = ", ".join(by)
    windows = {"_carried": _EARLIER_ROWS.format(block_key)}
    offset_exprs = _window_totals_sql(
        "key_name, key_value", windows, "n_rows", "label_sum"
    )
    key_columns = ["key_name", "key_value"]
    pack_keys = [*key_columns, *grid.range_columns]
    totals = _pack_totals(aggregate_key_totals(rows, keys, by), pack_keys).repartition(
        grid.tasks, *key_columns
    )
    offsets = _pack_totals(
        _unpack_totals(totals, pack_keys).selectExpr(*key_columns, *by, *offset_exprs),
        pack_keys,
    )
    offsets = materialize(offsets, "opening-totals").repartition(
        grid.tasks, *grid.range_columns
    )
    return (
        rows.unionByName(_unpack_totals(offsets, pack_keys), allowMissingColumns=True),
        block_key,
    )


def _pack_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's totals by period and shop into one row of arrays, to compress better."""
    value_columns = totals.drop(*keys).columns
    blocks = F.sort_array(F.collect_list(F.struct(*value_columns))).alias("blocks")
    array_exprs = (f"blocks.{name} as {name}" for name in value_columns)
    return totals.groupBy(*keys).agg(blocks).selectExpr(*keys, *array_exprs)


def _unpack_totals(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return packed_df.select(
        *keys, F.inline(F.arrays_zip(*packed_df.drop(*keys).columns))
    )


def _join_per_key(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Left-join the lookup on each key (null-safe), prefixing its columns with the key name."""
    # Replace key names with numeric IDs so the row count alone determines the lookup's size.
    key_id = F.array_position(F.array(*map(F.lit, ENCODING_KEYS)), F.col("key_name"))
    lookup = broadcast_if_small(lookup.withColumn("key_name", key_id))
    for key, column in keys.items():
        key_lookup = lookup.where(
            f"key_name = {list(ENCODING_KEYS).index(key) + 1}"
        ).selectExpr(
            *(
                f"{name} as {key}_{name}"
                for name in lookup.columns
                if name != "key_name"
            )
        )
        join_conditions = [
            f"{column} <=> {key}_key_value",
            *(f"{name} = {key}_{name}" for name in by),
        ]
        rows = rows.join(key_lookup, F.expr(" and ".join(join_conditions)), "left")
    return rows


def _select_best_method(correlations: Mapping[str, float | None]) -> str:
    """Return the first method tied for the highest correlation. Nulls rank last."""
    non_null = {method: r for method, r in correlations.items() if r is not None}
    top_methods = [
        method
        for method, r in non_null.items()
        if max(non_null.values()) - r <= CORRELATION_TIE_TOLERANCE
    ]
    return (top_methods or list(correlations))[0]
