"""Let-binding for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark's subexpression elimination does not apply across ``when`` branches or inside array
    lambdas, so an expensive expression such as a parse would otherwise be re-evaluated on each use.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]
