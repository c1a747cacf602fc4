"""Product hierarchy: items, categories and category groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.ordering import label_encode
from shelfcast.operators.panels import monthly_units
from shelfcast.schema import PERIOD

# Maps inclusive ranges of category IDs to group names.
CATEGORY_GROUPS = (
    (0, 0, "PC Headsets / Headphones"),
    (1, 7, "Access"),
    (8, 8, "Tickets (figure)"),
    (9, 9, "Delivery of goods"),
    (10, 17, "Consoles"),
    (18, 24, "Consoles Games"),
    (25, 25, "Accessories for games"),
    (26, 27, "phone games"),
    (28, 31, "CD games"),
    (32, 36, "Card"),
    (37, 42, "Movie"),
    (43, 54, "Books"),
    (55, 60, "Music"),
    (61, 72, "Gifts"),
    (73, 78, "Soft"),
    (79, 80, "Office"),
    (81, 82, "Clean"),
    (83, 83, "Elements of a food"),
)


def group_categories(categories: DataFrame) -> DataFrame:
    """Map each category to a ``group_name`` and ``group_code``.

    A category outside all ranges in ``CATEGORY_GROUPS`` uses its own name as the group name.
    """
    when_clauses = " ".join(
        f"when item_category_id between {min_id} and {max_id} then '{name}'"
        for min_id, max_id, name in CATEGORY_GROUPS
    )
    group_names_df = categories.selectExpr(
        "item_category_id",
        f"case {when_clauses} else item_category_name end as group_name",
    )
    return label_encode(group_names_df, "group_name", "group_code")


def item_groups(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the ``item_category_id`` and ``group_code`` of each item, null where unknown."""
    groups_df = broadcast_if_small(group_categories(categories).drop("group_name"))
    return items.join(groups_df, "item_category_id", "left").select(
        "item_id", "item_category_id", "group_code"
    )


def category_totals(sales: DataFrame, item_groups_df: DataFrame) -> DataFrame:
    """Aggregate monthly units and item counts per category and per group, including null keys.

    Sales are pre-aggregated to one row per period and item, so best sellers cannot skew the join
    and the row count equals the distinct item count.
    """
    keys = [PERIOD, "group_code", "item_category_id"]
    return (
        monthly_units(sales, ["item_id"])
        .join(item_groups_df, "item_id", "left")
        .groupingSets([keys, keys[:2]], *keys)
        .agg(
            F.expr("if(grouping_id() = 0, 'category', 'group') as level"),
            F.sum("units").alias("units"),
            F.count("*").alias("n_items"),
        )
        .select("level", *keys, "units", "n_items")
    )
