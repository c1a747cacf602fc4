"""Render Python numbers as SQL literals without losing precision.

Wide expressions are built as SQL strings, because Spark parses one string much faster than Python
can construct hundreds of Column objects.
"""

from collections.abc import Iterable


def sql_double(value: float) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def sql_doubles(values: Iterable[float]) -> str:
    """Return SQL for a constant ``array<double>``."""
    return _sql_array((repr(float(value)) for value in values), "double")


def sql_bigints(values: Iterable[int]) -> str:
    """Return SQL for a constant ``array<bigint>``."""
    return _sql_array(map(str, values), "bigint")


def _sql_array(literals: Iterable[str], element_type: str) -> str:
    joined = ",".join(literals)
    elements = f"split('{joined}', ',')" if joined else "array()"
    return f"cast({elements} as array<{element_type}>)"
