"""Reading landed JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Stands after a document while it is parsed, to tell whether the document is the whole text.
END = "end of document"
# A string, a number, or what stands between them.
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.]*(?:E-?[0-9]+)?|[^"0-9-]+'
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_doc(text: Column, schema: str) -> Column:
    """Parse a document into a struct of the fields a job needs; null unless the whole text is one JSON object.

    Spark's parser stops at the end of the first value and ignores what follows. So the document is parsed as the first of
    two elements, which must both be found. Numbers are declared as strings: a quoted number read as a numeric type would
    become null, while a string field keeps the token text of either form. Keys are declared as variants, see ``key_text``.
    """
    both = F.concat(F.lit("["), text, F.lit(f',{{"{END}":1}}]'))
    parsed = F.from_json(both, f"array<struct<{schema}, `{END}` int>>", STRICT)
    return F.when((F.size(parsed) == 2) & (parsed[1][END] == 1), parsed[0])


def key_text(value: Column) -> Column:
    """The text of a key that was parsed as a variant; null for numbers and other types, which are no keys."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object."""
    return parse_doc(text, "none string").isNotNull()


def non_empty(text: Column) -> Column:
    """True for non-null, non-empty text."""
    return text.isNotNull() & (F.length(text) > 0)


def plain_number(token: Column) -> Column:
    """A number with an exponent or a trailing ``.0`` in plain digits; unchanged if 38 digits can't hold its value."""
    small, large = (token.try_cast(kind) for kind in ("decimal(38,18)", "decimal(38,0)"))
    number = token.try_cast("double")
    return (
        F.when(small.cast("double") == number, F.regexp_replace(small.cast("string"), r"\.?0+$", ""))
        .when(large.cast("double") == number, large.cast("string"))
        .otherwise(token)
    )


def content_digest(text: Column) -> Column:
    """Digest of a document's value: key order, white space and the spelling of numbers (100, 100.0 or 1e2) don't
    count, but array order and value types do. Documents that the parser rejects, such as those that repeat
    a key, equal only those that are written alike.
    """
    value = F.to_json(F.try_parse_json(text))
    # Only numbers read as doubles are written with an exponent or a trailing zero; few documents have any.
    def spelled_plainly(written: Column) -> Column:
        tokens = F.regexp_extract_all(written, F.lit(JSON_TOKEN), F.lit(0))
        plain = F.transform(tokens, lambda t: F.when(t.rlike(r"^-?[0-9].*(E|\.0$)"), plain_number(t)).otherwise(t))
        return F.when(written.rlike(r"[0-9](E|\.0)"), F.array_join(plain, "")).otherwise(written)

    # As the element of an array, the value is named several times but parsed once.
    return F.sha2(F.coalesce(F.transform(F.array(value), spelled_plainly)[0], text), 256)
