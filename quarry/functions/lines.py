"""Line counting, splitting, stripping and previews of text columns.

Three line counts are offered, as text tools disagree on what a line is:

* ``universal``: a line ends at LF, CR or CRLF; a non-empty tail is one more line.
* ``segments``: the number of LF characters plus one (so an empty text has 1).
* ``unicode``: as universal, also ending at VT, FF, U+001C to U+001E, NEL, LS and PS.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIVERSAL_END = r"\r\n|[\n\r]"
UNICODE_END = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]"
_UNIVERSAL_LAST = r"[\n\r]\z"
_UNICODE_LAST = r"[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]\z"

# Characters that are white space for stripping: Unicode white space plus U+001C to U+001F.
STRIP_EDGES = r"(?U)\A[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z"

MODES = ("universal", "segments", "unicode")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_count(text: Column | str, mode: str = "universal") -> Column:
    """Line count of a whole text under the given mode."""
    t = _col(text)
    if mode == "segments":
        return (F.regexp_count(t, F.lit("\n")) + 1).cast("bigint")
    if mode not in MODES:
        raise ValueError(f"unknown line-count mode {mode!r}")
    ends, last = (UNIVERSAL_END, _UNIVERSAL_LAST) if mode == "universal" else (
        UNICODE_END, _UNICODE_LAST)
    tail = F.when((t != "") & ~t.rlike(last), 1).otherwise(0)
    return (F.regexp_count(t, F.lit(ends)) + tail).cast("bigint")


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space and U+001C to U+001F."""
    return F.regexp_replace(_col(text), STRIP_EDGES, "")


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only white space (as stripped above)."""
    return strip_whitespace(text) == ""


def split_lf(text: Column | str) -> Column:
    """Array of the LF-separated pieces of a text (a trailing LF gives a final empty piece)."""
    return F.split(_col(text), "\n", -1)


def preview(text: Column | str, n: int = 20) -> Column:
    """The first n code points of a text."""
    return F.substring(_col(text), 1, n)


def utf8_text(raw: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))
