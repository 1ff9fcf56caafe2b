"""Text expressions for dump lines and tag lists.

Dump lines are treated as text, not parsed as XML: a row element must sit on one
line, may be cut off, and attributes are found by plain substring search. This
keeps extraction a narrow, codegen-friendly projection over the scanned lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim": every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# One `<...>` tag of the angle form, with the padding inside the brackets left out
# of the captured group.
_ANGLE_TAG = r"<[\x00-\x20]*([^>]*?)[\x00-\x20]*>"
# Separator of the pipe form, absorbing the padding around each bar.
_PIPE_SEPARATOR = r"[\x00-\x20]*\|[\x00-\x20]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def xml_attribute(line: Column | str, name: str) -> Column:
    """Raw text of attribute ``name`` in a dump line.

    The value runs from the first ``name="`` anywhere in the line to the next double
    quote. The result is NULL when the needle is missing or never closed, and the
    empty string for an empty attribute. Matching is by substring, so ``Id`` also
    matches inside ``PostTypeId``; entities are not decoded.

    One regular-expression search per attribute, referenced once: the first
    match of ``name="..."`` (closed by a quote) is element 0 of all matches, and
    NULL when there is none.
    """
    pattern = rf'\Q{name}="\E([^"]*)"'
    return F.get(F.regexp_extract_all(_col(line), F.lit(pattern), 1), 0)


def unescape_entities(c: Column | str) -> Column:
    """Decode ``&lt;``, ``&gt;`` and ``&amp;``, once each and in that order."""
    out = _col(c)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def parse_tags(raw: Column | str) -> Column:
    """Tag list of a post's ``Tags`` attribute, as ``array<string>``.

    The text is entity-decoded and trimmed. When it contains both ``<`` and ``>``
    the tags are the contents of each ``<...>``; otherwise it is split on ``|``,
    which also covers a single bare tag. Each tag is trimmed and lower-cased,
    empty tags are dropped, and order and repeats are kept. A NULL or empty
    attribute gives an empty list.
    """
    text = trim_controls(unescape_entities(raw))
    lowered = F.lower(text)
    angled = text.contains("<") & text.contains(">")
    tags = F.when(angled, F.regexp_extract_all(lowered, F.lit(_ANGLE_TAG), 1)).otherwise(
        F.split(lowered, _PIPE_SEPARATOR)
    )
    return F.coalesce(F.array_remove(tags, ""), F.array().cast("array<string>"))


def leading_year(created: Column | str) -> Column:
    """Year text of a creation date: its first four characters, not validated."""
    return F.substring(_col(created), 1, 4)


# Dates and times written exactly as yyyy-mm-ddThh:mm:ss.fff.
_EXACT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def date_millis(created: Column | str) -> Column:
    """Milliseconds since 1970 of a creation date, every day having 24 hours; NULL unless it is a valid date
    written as ``yyyy-mm-ddThh:mm:ss.fff``."""
    text = _col(created)

    def number(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("long")

    time = ((number(12, 2) * 60 + number(15, 2)) * 60 + number(18, 2)) * 1000 + number(21, 3)
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    return F.when(text.rlike(_EXACT_TIME), days * 86_400_000 + time)
