"""Content fingerprint of JSON documents.

Two documents get the same fingerprint exactly when their parsed values are equal ignoring object key
order and white space between tokens; array order, string content and number spelling (1 versus 1.0)
all count. Spark's own JSON normalisation rewrites numbers, so the canonical text is built in Python,
one Arrow batch at a time, on the executors.
"""

from __future__ import annotations

import hashlib
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlake.functions.shipping import ship_by_value

ship_by_value(__name__)


# A string, a bracket, or a run of anything else; N stands alone, as no JSON token outside strings holds it.
_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}N"]|[^][{}N"]+', re.DOTALL)


class _Text(str):
    """Finished canonical text."""


class _Number(_Text):
    """A JSON number kept as its source spelling."""


def _reject_constant(token: str):
    raise ValueError(f"not JSON: {token}")


def _loads(text: str, constant=_reject_constant):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=constant)


def _loads_nested(text: str):
    """Parse JSON of any depth, innermost values first.

    A finished array or object stands in the text around it as NaN, which JSON itself doesn't have, so the standard parser
    only ever sees one level and asks for the finished values in their order.
    """

    def parse(parts: list[str], inner: list):
        left = iter(inner)
        value = _loads("".join(parts), lambda token: next(left) if token == "NaN" else _reject_constant(token))
        if next(left, left) is not left:
            raise ValueError("not JSON: misplaced value")
        return value

    levels: list[tuple[list[str], list]] = [([], [])]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            levels.append(([], []))
        levels[-1][0].append("?" if token.startswith("N") else token)
        if token in ("]", "}"):
            value = parse(*levels.pop())
            if not levels:
                raise ValueError("not JSON: closed too often")
            levels[-1][0].append("NaN")
            levels[-1][1].append(value)
    if len(levels) > 1:
        raise ValueError("not JSON: not closed")
    return parse(*levels[0])


def _write(value) -> str:
    """Canonical text of a parsed value. Parts that wait to be written are kept in a list, so depth has no limit."""
    out: list[str] = []
    waiting = [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, _Text):
            out.append(value)
        elif isinstance(value, dict):
            parts = [_Text("{")]
            for i, key in enumerate(sorted(value)):
                parts += [_Text("," * (i > 0) + json.dumps(key, ensure_ascii=False) + ":"), value[key]]
            waiting += reversed([*parts, _Text("}")])
        elif isinstance(value, list):
            parts = [_Text("[")]
            for i, item in enumerate(value):
                parts += [_Text(","), item] if i else [item]
            waiting += reversed([*parts, _Text("]")])
        else:
            out.append(json.dumps(value, ensure_ascii=False))
    return "".join(out)


def canonical_json(text: str | None) -> str | None:
    """Canonical text of a JSON value (sorted keys, no spaces, numbers as written); None if not JSON."""
    if text is None:
        return None
    try:
        try:
            value = _loads(text)
        except RecursionError:
            value = _loads_nested(text)
    except ValueError:
        return None
    return _write(value)


def fingerprint_text(text: str | None) -> str | None:
    """SHA-256 hex digest of the canonical text; None when the text is not JSON."""
    canon = canonical_json(text)
    if canon is None:
        return None
    return hashlib.sha256(canon.encode("utf-8", "surrogatepass")).hexdigest()


@F.pandas_udf(StringType())
def _fingerprint_batch(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint_text)


def json_fingerprint(text: Column) -> Column:
    """Fingerprint column of JSON text; null when the text does not parse."""
    return _fingerprint_batch(text)
