"""Numeric column helpers.

Rounding follows NumPy's rule (scale, round half to even, unscale), which
is what the scores and money columns are defined with; Spark's ``round``
rounds half up and ``bround`` rounds the decimal text, and both differ on
ties such as 0.125.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed as DECIMAL(18, MONEY_SCALE) so the result does not depend
# on the order in which partitions add up; precision 18 keeps the
# compact (long-backed) decimal fast path.
MONEY_SCALE = 4
MONEY = DecimalType(18, MONEY_SCALE)


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even: rint(x * 10^d) / 10^d."""
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


_LARGEST = 1.7976931348623157e308


def finite_or_null(col: Column | str) -> Column:
    """NaN and infinities become NULL (Spark treats NaN as larger than any number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) <= F.lit(_LARGEST), c)


# Decimal digits with an optional sign, dot and exponent. A plain cast would also read '5f' and '0x1p3'.
# The limits on digits keep every number that fits finite.
_NUMBER = r"^\s*[+-]?(\d{1,200}(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*$"
_SPACE = " \t\n\x0b\f\r"


def parse_number(col: Column | str) -> Column:
    """Text (or any type) to a finite double; unreadable values become NULL.

    '1,25', '5f', 'abc', 'NaN' and exponents of three digits are unreadable.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.rlike(c.cast("string"), F.lit(_NUMBER)), c.try_cast("double"))


def strip_space(col: Column | str) -> Column:
    """Text without white space (tabs and line ends included) around it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(_SPACE))


def exact_sum(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum money exactly as decimals, returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(DecimalType(18, scale))).cast("double")
