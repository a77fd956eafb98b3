"""Expressions for labelling rows by condition. Null conditions are treated as false."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, explode, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition."""
    (label, condition), *remaining = conditions.items()
    label_expr = when(condition, label)
    for label, condition in remaining:
        label_expr = label_expr.when(condition, label)
    return label_expr.otherwise(otherwise)


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode the labels of all matching conditions into one row each."""
    return explode(
        array_compact(
            array(*(when(condition, label) for label, condition in conditions.items()))
        )
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true; never null."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))
