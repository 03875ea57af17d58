"""Column expression for controlling predicate pushdown in the Catalyst optimizer."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. For parsing expressions that costs more than it saves. A filter on a generator's
    output cannot be pushed below the generator.
    """
    return explode(array(value))
