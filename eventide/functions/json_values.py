"""Positional values of flat JSON objects, kept as written.

Spark's JSON reader re-renders numbers and nested objects (``13.80`` becomes
``13.8``), so reading values exactly as written needs a small scanner.  It runs
as an Arrow-batched pandas UDF, one call per batch of rows, on the executors.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_DECODER = json.JSONDecoder()
_WS = " \t\n\r"


def _skip(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def first_values(text: str | None, n: int) -> list[str | None] | None:
    """The first ``n`` values of a JSON object in document order.

    Strings are decoded; numbers, booleans and nested values keep their text;
    ``null`` gives None.  Returns None when ``text`` is not one complete object.
    """
    if text is None:
        return None
    try:
        if not isinstance(json.loads(text), dict):
            return None
    except ValueError:
        return None
    out: list[str | None] = []
    i = _skip(text, 0) + 1
    i = _skip(text, i)
    if text[i] == "}":
        return out
    while len(out) < n:
        _, i = _DECODER.raw_decode(text, _skip(text, i))
        i = _skip(text, i) + 1
        start = _skip(text, i)
        value, i = _DECODER.raw_decode(text, start)
        if value is None:
            out.append(None)
        elif isinstance(value, str):
            out.append(value)
        else:
            out.append(text[start:i])
        i = _skip(text, i)
        if text[i] == "}":
            break
        i += 1
    return out


def positional_values(col: str | Column, n: int = 6) -> Column:
    """``array<string>`` of the first ``n`` values of a flat JSON object, NULL when the
    text is not a complete object."""

    @F.pandas_udf("array<string>")
    def _values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: first_values(t, n))

    return _values(F.col(col) if isinstance(col, str) else col)
