"""Small helpers for building column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that uses it, which would parse
    the same text several times. It does not inline across a generator, so exploding a
    single-element array acts as a barrier.
    """
    return explode_outer(array(expr))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null, in a form that allows Parquet predicate pushdown."""
    return reduce(and_, [col(col_name).isNotNull() for col_name in col_names])


def nulls_last_sort_key(col_name: str) -> list[Column]:
    """Return a null flag and the column, as struct fields that sort ascending with nulls last."""
    return [col(col_name).isNull().alias(f"no_{col_name}"), col(col_name)]
