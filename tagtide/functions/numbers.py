"""Number parsing for metric text.

Two rules coexist because the jobs they serve disagree on purpose:

* ``strict_long`` reads event metrics: an optional sign and ASCII digits within
  signed 64 bits, anything else counting as 0 so the event still counts.
* ``whole_long`` and ``finite_double`` read statistics during cleaning: any
  decimal number with a whole value (``12.0``, ``1e3``) is an integer, while junk
  becomes NULL instead of 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.text import trim_controls

# An optional sign and ASCII digits, nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A plain decimal number: sign, digits with an optional point, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Its sign, digits before and after the point, and exponent.
_NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """Signed 64-bit integer of an optional sign and ASCII digits, else 0."""
    text = _col(c)
    value = F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long"))
    return F.coalesce(value, F.lit(0).cast("long"))


def whole_long(c: Column | str) -> Column:
    """64-bit integer of any decimal number with a whole value, else NULL.

    Surrounding spaces are allowed. ``12.0`` and ``1e3`` are accepted; ``1.5``,
    ``NaN``, junk and values outside signed 64 bits give NULL. Plain integers are cast. For the rest, the
    digits and the exponent tell whether the value is whole, so no precision limits the answer: the digits without
    outer zeros are followed by as many zeros as the exponent says, and a negative number of them is a fraction.
    """
    text = trim_controls(_col(c))

    def part(group: int) -> Column:
        return F.regexp_extract(text, _NUMBER_PARTS, group)

    digits = F.concat(part(2), part(3))
    kept = F.regexp_replace(digits, "0+$", "")
    exponent = F.when(part(4) == "", F.lit(0).cast("long")).otherwise(part(4).try_cast("long"))
    zeros = exponent - F.length(part(3)) + F.length(digits) - F.length(kept)
    whole = F.concat(part(1), F.regexp_replace(kept, "^0+", ""), F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("long")
    scaled = F.when(kept == "", F.lit(0).cast("long")).when(zeros.between(0, 18), whole)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long")).when(text.rlike(_DECIMAL_NUMBER), scaled)


def finite_double(c: Column | str) -> Column:
    """Double of any finite decimal number, else NULL (junk, NaN and infinities)."""
    text = trim_controls(_col(c))
    value = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
