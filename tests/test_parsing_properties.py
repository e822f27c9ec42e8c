"""Cell parsing rules checked against plain Python on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from typewise.functions.keys import decimal_number, whole_number

CELL = st.text(alphabet="0123456789+-.eE xa", min_size=0, max_size=8)


def python_whole(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", text):
        return None
    value = int(text.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def python_decimal(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), CELL), min_size=1, max_size=300))
def test_cells_parse_like_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = df.select(whole_number("t").alias("w"), decimal_number("t").alias("d")).collect()
    for cell, row in zip(cells, got):
        assert row.w == python_whole(cell), cell
        assert row.d == python_decimal(cell), cell
