"""Column functions: calendar parts, date keys, exact money arithmetic, string joins.

All are built from Spark's native expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from starloom.functions.scalar import (
    calendar_columns,
    concat_blank_separated,
    date_key,
    null_as_zero,
    total_after_tax,
    total_before_tax,
)

__all__ = [
    "calendar_columns",
    "concat_blank_separated",
    "date_key",
    "null_as_zero",
    "total_after_tax",
    "total_before_tax",
]
