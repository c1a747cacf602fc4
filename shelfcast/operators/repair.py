"""Outlier detection and imputation for prices and counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.units import MAX_UNITS
from shelfcast.operators.bloom import broadcast_or_bloom_join
from shelfcast.operators.medians import group_medians
from shelfcast.schema import CELL_KEYS, PERIOD
from shelfcast.sources.scratch import materialize

# Maps each imputable column to the boolean column that indicates it was imputed.
FLAG_COLUMNS = {"item_price": "price_flagged", "item_cnt_day": "count_flagged"}


def find_price_extremes(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each item's lowest-priced (``side`` low) and highest-priced (``side`` high) rows.

    Ties are broken by ascending row id. Spark also applies the ``row_number`` limit before the
    shuffle, so each task shuffles at most ``top_n`` rows per item.
    """

    def select_top_n(side, sort_order):
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(sort_order, "row_id")
        )
        return (
            sales.where("item_price is not null")
            .withColumns({"side": F.lit(side), "place": rank})
            .where(f"place <= {top_n}")
            .select(
                "item_id", "side", "place", "row_id", "shop_id", PERIOD, "item_price"
            )
        )

    return select_top_n("low", F.asc("item_price")).unionByName(
        select_top_n("high", F.desc("item_price"))
    )


def find_outlier_cells(sales: DataFrame, factor: float = 10) -> DataFrame:
    """Return outlier prices and counts, each with its item's median.

    A price is an outlier if it is not positive or differs from the median by a ratio greater than
    ``factor``. A count is an outlier if it exceeds both the label cap (``MAX_UNITS``) and
    ``factor`` times the median.
    """
    medians = group_medians(sales, ["item_id"], list(FLAG_COLUMNS)).selectExpr(
        "item_id", "item_price as usual_price", "item_cnt_day as usual_count"
    )
    is_price_outlier = (
        f"item_price <= 0 or item_price > {factor} * usual_price"
        f" or {factor} * item_price < usual_price"
    )
    is_count_outlier = (
        f"item_cnt_day > {MAX_UNITS} and item_cnt_day > {factor} * usual_count"
    )
    return (
        sales.join(materialize(medians, "item-medians"), "item_id")
        .where(f"{is_price_outlier} or {is_count_outlier}")
        .selectExpr(
            "row_id",
            "item_id",
            f"stack(2, 'item_price', item_price, usual_price, {is_price_outlier},"
            f" 'item_cnt_day', item_cnt_day, usual_count, {is_count_outlier})"
            " as (field_name, cell_value, item_median, is_suspect)",
        )
        .where("is_suspect")
        .select("row_id", "field_name", "item_id", "cell_value", "item_median")
    )


def named_rows(sales: DataFrame, flags: DataFrame) -> DataFrame:
    """Materialize ``row_id``, ``CELL_KEYS`` and flag columns for sales rows referenced by a flag."""
    flag_exprs = (
        F.expr(f"bool_or(field_name <=> '{c}') as {flag_col}")
        for c, flag_col in FLAG_COLUMNS.items()
    )
    row_flags = materialize(flags.groupBy("row_id").agg(*flag_exprs), "marks")
    return materialize(
        broadcast_or_bloom_join(
            sales.select("row_id", *CELL_KEYS), row_flags, ["row_id"]
        ),
        "named-rows",
    )


def impute_flagged_cells(sales: DataFrame, flags: DataFrame) -> DataFrame:
    """Return all sales with flagged values imputed, adding ``price_flagged`` and ``count_flagged``.

    The imputed value is the median of the column's unflagged values for the same shop, item and
    period, or null if there are none. Imputed counts are rounded half to even.
    """
    return impute_from_flagged_rows(sales, named_rows(sales, flags))


def impute_from_flagged_rows(sales: DataFrame, referenced_rows: DataFrame) -> DataFrame:
    """Impute like ``impute_flagged_cells``, given the precomputed output of ``named_rows``.

    Only those rows and others with the same shop, item and period are shuffled.
    """
    flagged_rows = referenced_rows.where(" or ".join(FLAG_COLUMNS.values()))
    group_rows = (
        broadcast_or_bloom_join(
            sales, flagged_rows.select(*CELL_KEYS), CELL_KEYS, "left_semi"
        )
        .join(flagged_rows.drop(*CELL_KEYS), "row_id", "left")
        .selectExpr(
            *CELL_KEYS,
            *(
                f"if({flag_col}, null, {c}) as {c}"
                for c, flag_col in FLAG_COLUMNS.items()
            ),
        )
    )
    medians = group_medians(
        materialize(group_rows, "peer-rows"), CELL_KEYS, list(FLAG_COLUMNS)
    )
    imputed_values = flagged_rows.join(
        materialize(medians, "cell-medians"), CELL_KEYS
    ).selectExpr(
        "row_id",
        *FLAG_COLUMNS.values(),
        "item_price as new_price",
        "rint(item_cnt_day) as new_count",
    )
    return (
        broadcast_or_bloom_join(
            sales, materialize(imputed_values, "patches"), ["row_id"], "left"
        )
        .fillna(False, list(FLAG_COLUMNS.values()))
        .withColumn("item_price", F.expr("if(price_flagged, new_price, item_price)"))
        .withColumn(
            "item_cnt_day", F.expr("if(count_flagged, new_count, item_cnt_day)")
        )
        .drop("new_price", "new_count")
    )


def unmatched_flags(referenced_rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Return distinct flags with an unknown row or field, with their ``problem`` and count.

    ``referenced_rows`` is the output of ``named_rows``, or any superset of those sales rows.
    """
    is_imputable = F.col("field_name").isin(*FLAG_COLUMNS)
    problem = (
        F.when(F.col("known").isNull(), "unknown_row")
        .when(is_imputable, None)
        .otherwise("unknown_field")
    )
    return (
        flags.groupBy("row_id", "field_name")
        .agg(F.count("*").alias("n_flags"))
        .join(referenced_rows.selectExpr("row_id", "true as known"), "row_id", "left")
        .select("row_id", "field_name", problem.alias("problem"), "n_flags")
        .where("problem is not null")
    )
