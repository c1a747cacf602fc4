"""Input table schemas and key columns shared across the library.

A *period* is a month number (``date_block_num``), a *pair* is a shop-item combination, a *cell* is
a pair in one period, and a *target* is a request to forecast a pair.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

PERIOD = "date_block_num"
LABEL = "item_cnt_month"
PAIR_KEYS = ["shop_id", "item_id"]
CELL_KEYS = [PERIOD, *PAIR_KEYS]
SHOP_MONTH_KEYS = [PERIOD, "shop_id"]
ITEM_MONTH_KEYS = [PERIOD, "item_id"]
# Deduplication key: sales rows that match on these columns are duplicates.
SALES_RECORD_KEYS = ["sale_date", *CELL_KEYS, "item_price", "item_cnt_day"]

# Alternative column names commonly found in files. CSV output uses these aliases.
FILE_COLUMN_ALIASES = {"sale_date": "date", "id": "ID"}


@dataclass(frozen=True)
class TableSpec:
    """An input table's accepted file names and the SQL type of each column."""

    names: tuple[str, ...]
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    has_free_text: bool = False

    @property
    def name(self) -> str:
        return self.names[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def bind(self, fields: Sequence[str]) -> dict[str, str]:
        """Map a file's field names to table columns, in schema order, ignoring extra fields."""
        column_mapping = {}
        for column in self.columns:
            field = column if column in fields else FILE_COLUMN_ALIASES.get(column)
            if field in fields:
                column_mapping[field] = column
            elif column not in self.optional:
                raise ValueError(
                    f"{self.name} lacks the column {column}; it has {list(fields)}"
                )
        return column_mapping


SALES = TableSpec(
    ("daily_sales", "sales_train"),
    {
        "row_id": "bigint",
        "sale_date": "string",
        "date_block_num": "int",
        "shop_id": "bigint",
        "item_id": "bigint",
        "item_price": "double",
        "item_cnt_day": "double",
        "loaded_at": "timestamp_ntz",
    },
    optional=("row_id", "loaded_at"),
)
FLAGS = TableSpec(
    ("flagged_cells",),
    {"row_id": "bigint", "field_name": "string", "remark": "string"},
    optional=("remark",),
    has_free_text=True,
)
ITEMS = TableSpec(
    ("item_catalog", "items"),
    {"item_id": "bigint", "item_name": "string", "item_category_id": "bigint"},
    has_free_text=True,
)
CATEGORIES = TableSpec(
    ("item_categories",),
    {"item_category_id": "bigint", "item_category_name": "string"},
    has_free_text=True,
)
SHOPS = TableSpec(
    ("shops",), {"shop_id": "bigint", "shop_name": "string"}, has_free_text=True
)
TARGETS = TableSpec(
    ("forecast_targets", "test"),
    {"id": "bigint", "shop_id": "bigint", "item_id": "bigint"},
)
TEMPLATE = TableSpec(
    ("forecast_template", "sample_submission"),
    {"id": "bigint", "item_cnt_month": "double"},
)
FILE_LINES = TableSpec(
    ("sales_file_lines",),
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    has_free_text=True,
)
