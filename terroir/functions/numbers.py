"""Helpers for parsing numbers and rounding without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column
from terroir.functions.text import WHITE_SPACE_PATTERN

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
MONEY_TYPE = "decimal(28,2)"


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(number) < float("inf")


def is_positive(number: ColumnOrName) -> Column:
    """Check whether a number is finite and greater than zero."""
    return (column(number) > 0) & is_finite(number)


def nan_as_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal with a dot or comma separator, returning null for anything else, including `NaN`."""
    number = F.regexp_extract(
        F.translate(text, ",", "."),
        rf"\A{WHITE_SPACE_PATTERN}*({DECIMAL_PATTERN}){WHITE_SPACE_PATTERN}*\z",
        1,
    )
    return number.try_cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, including spreadsheet-style values such as `12.0`, returning null for anything else."""
    return F.regexp_extract(
        text,
        rf"\A{WHITE_SPACE_PATTERN}*([+-]?[0-9]+)(?:\.0*)?{WHITE_SPACE_PATTERN}*\z",
        1,
    ).try_cast("bigint")


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Round the exact quotient to the nearest integer, with ties toward positive infinity (-2.5 becomes -2).

    The dividend must be an integer or a decimal, and the divisor a positive integer.
    """
    doubled_dividend = F.floor(column(dividend) * 2)
    doubled_divisor = column(divisor) * 2

    def divide_and_round(numerator: Column) -> Column:
        shifted = numerator + column(divisor)
        return F.call_function(
            "div", shifted - F.pmod(shifted, doubled_divisor), doubled_divisor
        )

    # Decimal division is much slower than integer division, so use it only for sums that overflow bigint.
    return F.coalesce(
        divide_and_round(doubled_dividend.try_cast("bigint")),
        divide_and_round(doubled_dividend),
    )


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage change between two integers, rounded to one decimal place with ties away from zero.

    The result is null when `before` is zero.
    """
    before = column(before)
    change = column(after) - before
    tenths = rounded_quotient(F.abs(change) * 1000, F.abs(before))
    return F.when(
        before != 0,
        F.when((change < 0) == (before < 0), tenths).otherwise(-tenths) / 10,
    )


def format_decimal(number: ColumnOrName) -> Column:
    """Format a non-negative double with no exponent and at least one decimal place: 1.2E7 becomes `12000000.0`."""
    text = column(number).cast("string")
    digits = F.regexp_replace(text, r"\.|0*E.*", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    return (
        F.when(~text.contains("E"), text)
        .when(
            exponent > 0,
            F.concat(
                F.left(padded, exponent + 1), F.lit("."), F.substr(padded, exponent + 2)
            ),
        )
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
    )
