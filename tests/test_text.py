"""Tests that number formatting and template rendering match Python's string formatting."""

import random
import sys

import pytest
from pyspark.sql import functions as F

from tillcast.functions.text import fill_template, two_decimals


def test_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(3)
    values = [
        0.125,
        0.375,
        1.005,
        2.675,
        1234.5,
        -0.001,
        -0.0,
        0.005,
        0.995,
        1e15 + 0.125,
        -8e18,
    ]
    for digits in range(1, 22):
        values += [
            rng.randrange(-(10**digits), 10**digits, 5) / 1000 for _ in range(200)
        ]
    values += [rng.uniform(-1, 1) * 10.0**digits for digits in range(18, 309)]
    values += [
        2.0**power * factor
        for power in range(62, 1024, 31)
        for factor in (1, 1 - 2**-53)
    ]
    values += [1e22, 1e23, sys.float_info.max]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value double")
    for value, text in df.select("value", two_decimals(F.col("value"))).collect():
        assert text == (None if value is None else f"{value:.2f}")


@pytest.mark.parametrize(
    "template", ["", "{a}", "{{a}} {{{a}}} {b}{a}", "$1 \\1 %s é\n{b}"]
)
def test_fill_template_substitutes_in_single_pass(spark, template):
    values = {"a": "{b}", "b": "{{"}
    rendered = fill_template(
        template, {name: F.lit(text) for name, text in values.items()}
    )
    assert spark.range(1).select(rendered).first()[0] == template.format(**values)


def test_fill_template_rejects_unknown_placeholder(spark):
    with pytest.raises(ValueError, match="unknown placeholder"):
        fill_template("{typo}", {"a": F.lit("1")})
