"""Column expressions on the words of a text: runs of anything but ASCII white space."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, lit, split, transform

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """The words in order; a null text has none."""
    return array_remove(split(null_to_empty(text), WHITESPACE_PATTERN), "")


def has_word(text: Column | str) -> Column:
    return null_to_empty(text).rlike(WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for a body that uses it often.

    An expression that is named inside an array function is otherwise computed for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
