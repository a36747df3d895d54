"""Number formatting and report template rendering."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computes the exact digits of a double outside the bigint range, which is an integer times a power
# of two. The number is stored as 35 nine-digit limbs. Each step multiplies it by up to 2^29 and
# propagates carries by one limb; the steps after the last multiplication flush remaining carries.
FULL_PRECISION_FORMAT_SQL = """value -> aggregate(
    transform(
        sequence(0, 70),
        step -> shiftleft(1L, least(greatest(int(log2(value)) - 55 - 29 * step, 0), 29))),
    array(bigint(value / pow(2, int(log2(value)) - 55))) || array_repeat(0L, 34),
    (groups, factor) -> transform(
        groups,
        (own, at) -> (own % 1000000000 + coalesce(get(groups, at - 1) div 1000000000, 0)) * factor),
    groups -> trim(LEADING '0' FROM
        concat_ws('', transform(reverse(groups), own -> lpad(string(own), 9, '0')))))"""


def _format_number(value: Column) -> Column:
    # Unlike round() and format_string(), this rounds the binary value, not its shortest decimal form.
    return F.call_function("format_number", value, F.lit("0.00"))


def two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even."""
    # format_number is limited to 17 digits, so format the integer part of large values separately.
    integer_part = value.try_cast("bigint")
    exact_decimal = integer_part.cast("decimal(21,2)") + _format_number(
        value - integer_part
    ).cast("decimal(3,2)")
    magnitude = F.abs(value)
    digits = F.call_function(
        "transform", F.array(magnitude), F.expr(FULL_PRECISION_FORMAT_SQL)
    )[0]
    return (
        F.when((magnitude < 1e12) | (magnitude >= float("inf")), _format_number(value))
        .when(magnitude <= 9e18, exact_decimal.cast("string"))
        .when(
            magnitude > 9e18,
            F.concat(F.when(value < 0, "-").otherwise(""), digits, F.lit(".00")),
        )
    )


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each `{name}` placeholder with its value and unescape doubled braces."""
    parts = [F.lit("")]
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"unknown placeholder {{{name}}}; expected one of {sorted(values)}"
            )
        parts.append(values[name])
    return F.concat(*parts)
