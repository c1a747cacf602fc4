"""Column expressions shared by the text operators."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


class PassthroughColumns:
    """Renames every column except ``used_cols`` to a temporary alias.

    This prevents an operator's intermediate columns from colliding with the caller's columns.
    """

    def __init__(self, df: DataFrame, *used_cols: str) -> None:
        self._names = df.columns
        self._aliases = [
            name.lower() if name.lower() in used_cols else f"_carried_{index}"
            for index, name in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def restore(self, df: DataFrame, **result_cols: Column) -> DataFrame:
        """Restore the original columns and append ``result_cols``.

        A result column with the same name as an original column replaces it in place.
        """
        restored_cols = [
            (
                result_cols[name.lower()].alias(name.lower())
                if name.lower() in result_cols
                else F.col(alias).alias(name)
            )
            for name, alias in zip(self._names, self._aliases)
        ]
        existing_names = {name.lower() for name in self._names}
        new_cols = [
            col.alias(name)
            for name, col in result_cols.items()
            if name not in existing_names
        ]
        return df.select(*restored_cols, *new_cols)


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def short_text_hash(text: Column | str) -> Column:
    """Return a 32-bit hash for distinguishing different texts with the same ``doc_id``."""
    return F.hash(coalesce_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def typed_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal with the given DDL schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def bucketize(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` below ``value`` using binary search; return 0 for null."""
    bounds_col = typed_literal(list(bounds), "array<bigint>")
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        typed_literal(steps, "array<int>"),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_col, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
