"""Words of a text: runs of characters other than the six ASCII white-space characters."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value

SPACE_CHARS = "\\x20\\x09-\\x0D"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CHARS}]+")), F.lit(0)).cast("long")


def word_windows(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All words of ``text`` in order, in lists of about ``size`` bytes, so that a very long text is never
    held as one list. ``bytes.split`` splits at exactly the ASCII white space; a window ends where a word
    does."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and text[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        yield text[start:end].split()
        start = end
    yield text[start:].split()


ship_by_value(__name__)
