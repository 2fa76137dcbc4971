"""Array counts that give 0 for a null array whatever ``spark.sql.ansi.enabled`` says.

With ANSI mode off, ``size(null)`` is -1; these helpers never let that reach a sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_or_zero(arr: Column) -> Column:
    """The number of elements, 0 for a null array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def count_where(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """The number of elements satisfying ``pred``, 0 for a null array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, pred)))


def is_empty_array(arr: Column) -> Column:
    """True for a non-null array without elements."""
    return arr.isNotNull() & (F.size(arr) == 0)
