"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines projected expressions into the filter, which would parse a line once for
    every field tested. Spark never pushes a filter below a generator whose output it references.
    """
    return F.explode(F.array(expr))
