"""Strict conversions of number text, case by case."""

from decimal import Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.functions import casts


def _all(spark, convert, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[1] for r in sorted(rows.select("i", convert(rows["text"])).collect())]


def _whole(text):
    with localcontext() as context:
        context.prec = 60
        value = int(Decimal(text.strip()))
    return value if -2**63 <= value < 2**63 else None


def test_long_text_is_truncated_toward_zero(spark):
    texts = ["1.29999999999e1", "129999999999e-10", "-1.99e0", "12.999999999999999999", "9223372036854775807", "9.223372036854775807e18",
             "9.3e18", "1e3", "00.5e1", "5e-1", ".5E1", " 7 ", "+8.", "1e400", "-0.0e5", "1200000.0", "92233720368547758079e-1"]
    assert _all(spark, casts.strict_long, texts) == [None if t == "1e400" else _whole(t) for t in texts]
    assert _all(spark, casts.strict_long, ["", "e1", "NaN", "None", "1e", "1.2.3", None, "0x10"]) == [None] * 8


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"\A[+-]?[0-9]{1,20}(\.[0-9]{0,12})?([eE][+-]?[0-9]{1,2})?\Z"), min_size=50, max_size=200))
def test_long_text_equals_exact_decimals(spark, texts):
    assert _all(spark, casts.strict_long, texts) == [_whole(t) for t in texts]


@pytest.mark.parametrize("seconds, day", [(-86400, "1969-12-31"), (-1, "1969-12-31"), (0, "1970-01-01"), (-62135596800, "0001-01-01"),
                                          (-62135596801, None), (253402300799, "9999-12-31"), (253402300800, None)])
def test_epoch_seconds(spark, seconds, day):
    rows = spark.createDataFrame([(seconds,)], "s long")
    assert rows.select(casts.epoch_seconds_to_date(rows["s"]).cast("string")).first()[0] == day
