"""Narrowing casts that flag out-of-range values instead of failing, clamping or wrapping around."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class NumberType:
    """A Spark numeric type and its allowed range of values.

    The range is checked before the cast. ``try_cast`` throws and catches an exception for every
    out-of-range value, which is many times slower when such values are common.
    """

    name: str
    lowest: int | Decimal
    highest: int | Decimal

    def holds(self, value: Column) -> Column:
        return value.between(self.lowest, self.highest)

    def convert(self, value: Column) -> Column:
        """Cast the value to this type, returning null if it is out of range."""
        return when(self.holds(value), value.cast(self.name))


INT = NumberType("int", -(2**31), 2**31 - 1)
SMALLINT = NumberType("smallint", -(2**15), 2**15 - 1)
# Spark's tinyint is signed, so 0 to 255 needs the next larger type.
UNSIGNED_BYTE = NumberType("smallint", 0, 255)


def decimal_type(precision: int, scale: int) -> NumberType:
    max_value = Decimal(f"{'9' * precision}e-{scale}")
    return NumberType(
        f"decimal({precision},{scale})", max_value.copy_negate(), max_value
    )


def count_out_of_range(conversions: Iterable[tuple[Column, NumberType]]) -> Column:
    """Count the values that are out of range for their target type. Nulls are not counted."""
    return sum(
        (when(~target.holds(value), 1).otherwise(0) for value, target in conversions),
        lit(0),
    )
