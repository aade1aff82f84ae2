"""Parse scores, ids and dates from manually entered text. Malformed values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, substring_index, when

# Spark's cast also accepts "NaN", "Infinity" and "64d", so validate the format first.
_DECIMAL = r"\A\s*+[+-]?+(?=\.?\d)\d*+\.?+\d*+(?:[eE][+-]?+\d++)?+\s*+\z"
_ZERO = r"\A(?![^eE]*[1-9])" + _DECIMAL
_UP_TO_19_SIGNIFICANT_DIGITS = (
    r"\A(?![^1-9eE]*+[1-9](?:\.?\d){18}[\d.]*[1-9])" + _DECIMAL
)
# Fast path: nearly all cells are plain integers.
_PLAIN_INTEGER = r"\A\d{1,18}\z"
_MONTH_DAY_YEAR = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def parse_score(text: Column) -> Column:
    """Parse a finite decimal such as ``64``, `` +64.5`` or ``640e-1`` as a double."""
    fast_path = when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint").cast("double"))
    return fast_path.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_id(text: Column) -> Column:
    """Parse a whole number that fits in 64 bits, so ``12.0`` becomes 12 and ``12.5`` becomes null.

    A double loses precision on large ids, so it is only used to check magnitude. Valid values fit a DECIMAL exactly.
    Keep this expression short: Spark inlines it, and the JVM does not compile very long methods.
    """
    decimal_value = text.try_cast("decimal(38, 19)")
    is_exact = text.rlike(_UP_TO_19_SIGNIFICANT_DIGITS) & (
        F.abs(text.try_cast("double")) >= 1
    )
    return (
        when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(is_exact & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def parse_date(text: Column) -> Column:
    """Parse a month/day/year date such as ``3/9/2023``. Any other format returns null."""
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    year_month_day = concat_ws("-", substring_index(text, "/", -1), month, day)
    return when(text.rlike(_MONTH_DAY_YEAR), year_month_day.try_cast("date"))
