"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An intermediate column does not guarantee this: the optimiser inlines a column that is
    referenced once, even into a lambda, where it is then re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]
