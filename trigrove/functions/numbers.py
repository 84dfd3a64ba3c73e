"""Strict number parsing and Java-style number text.

Corpus counts arrive as text. The accepted form is a base-10 integer with
optional surrounding ASCII white space and one optional leading ``+`` or ``-``;
``5.0``, ``x`` and the empty string are invalid, and so is a value out of the
target type's range. Spark's own cast is more lenient (it accepts ``5.0`` and
trims control characters), so a pattern gates it.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The vectorised helper below runs in Python workers, which may not have this
# package on their path: ship this module's code with the function instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_WS = r"[ \t\n\x0B\f\r]"
STRICT_INTEGER_PATTERN = rf"^{_ASCII_WS}*[+-]?[0-9]+{_ASCII_WS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column | str, type_name: str) -> Column:
    t = _col(text)
    trimmed = F.regexp_replace(t, rf"^{_ASCII_WS}+|{_ASCII_WS}+$", "")
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), trimmed.try_cast(type_name))


def strict_long(text: Column | str) -> Column:
    """Text to a 64-bit integer, or null when the text is absent or invalid."""
    return _strict(text, "bigint")


def strict_int(text: Column | str) -> Column:
    """Text to a 32-bit integer, or null when the text is absent or invalid."""
    return _strict(text, "int")


def java_double_repr(value: float) -> str:
    """``Double.toString`` layout with the fewest digits that read back.

    Plain decimal with at least one fractional digit when
    ``1e-3 <= |value| < 1e7``, otherwise ``d.dddE-n``.
    """
    if value != value:
        return "NaN"
    if value in (float("inf"), float("-inf")):
        return "Infinity" if value > 0 else "-Infinity"
    sign = "-" if str(value).startswith("-") else ""
    magnitude = abs(value)
    if magnitude == 0.0:
        return f"{sign}0.0"
    # repr gives the shortest digit string that reads back to the same double.
    _, digit_tuple, exp = Decimal(repr(magnitude)).as_tuple()
    digits = "".join(map(str, digit_tuple)).lstrip("0")
    exponent = len(digits) + exp - 1  # scientific exponent of the first digit
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= magnitude < 1e7:
        if exponent >= 0:
            whole = digits[: exponent + 1].ljust(exponent + 1, "0")
            frac = digits[exponent + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exponent - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


@F.pandas_udf(StringType())
def _java_double_text(values: pd.Series) -> pd.Series:
    # Each distinct value of the Arrow batch is formatted once: model columns
    # hold few distinct probabilities, so most rows are a dictionary lookup.
    table = {v: java_double_repr(float(v)) for v in values.dropna().unique()}
    text = values.map(table).astype(object)
    text[values.isna()] = None
    return text


def java_double_text(value: Column | str) -> Column:
    """A double column as Java prints it (``0.05``, ``1.0E-4``, ``0.0``)."""
    return _java_double_text(_col(value).cast("double"))


def java_whole_double_text(value: Column | str) -> Column:
    """A whole number printed as a Java double: ``4.0``, ``1.2345678E7``.

    Below ``1e7`` the text is ``n.0``; from there on, the exponent form. Only
    Spark built-ins are used, so this stays in generated code.
    """
    v = _col(value).cast("bigint")
    absolute = F.abs(v).cast("string")
    digits = F.regexp_replace(absolute, "0+$", "")
    tail = F.substring(digits, 2, 1 << 20)
    mantissa = F.concat(
        F.substring(digits, 1, 1),
        F.lit("."),
        F.when(F.length(tail) > 0, tail).otherwise(F.lit("0")),
    )
    scientific = F.concat(
        F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
        mantissa,
        F.lit("E"),
        (F.length(absolute) - 1).cast("string"),
    )
    return F.when(F.abs(v) < 10_000_000, F.concat(v.cast("string"), F.lit(".0"))).otherwise(
        scientific
    )
