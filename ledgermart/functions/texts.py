"""String collations. Each normalizes a string column for comparison and grouping."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim

Collation = Callable[[Column], Column]


def exactly(text: Column) -> Column:
    return text


def loosely(text: Column) -> Column:
    """Lowercase and trim trailing spaces, like a case-insensitive, accent-sensitive SQL collation."""
    return lower(rtrim(text))
