"""Finding credentials in texts by known patterns and by learned formats.

Three patterns find secrets with a telling context or prefix. What they find is labelled by its pattern and
teaches one probabilistic automaton per pattern how such values are built: the values form a prefix tree,
and states whose continuations agree within statistical error are merged (the ALERGIA method). Every other
long run of credential characters is then scored by its likelihood under these automata, against an
automaton of ordinary runs, and reported as ``format`` if a credential format explains it far better.

Spans are in code points with the end exclusive. Whole texts are scanned once; only the runs found, a small
table, are read again.

Defined cases: null and empty texts have no spans; repeated rows are reported each; without any labelled
value nothing is learned and only the patterns count; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.llm.storage import new_folder, stored

#: Kind, pattern, the group whose length counts, and its least length; matches that are shorter are dropped.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]{32,}"), 0, 32),
]
KINDS = [kind for kind, *_ in PATTERNS]
LEARNED = "format"
RUN = re.compile("[A-Za-z0-9+/_=-]{16,}")
SAMPLE = 2_000
FOUND = "row long, doc_id long, spans array<struct<kind:string,start:long,end:long,value:string>>"
END = ""


@dataclass
class State:
    """How often values pass, end and go on in a state of a prefix tree or automaton."""

    visits: int = 0
    ends: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, State] = field(default_factory=dict)

    def count(self, symbol: str) -> int:
        return self.counts.get(symbol, 0) if symbol else self.ends


def symbols(value: str) -> str:
    """The classes of a value's characters: digits, hexadecimal and other letters by case; signs as they are."""
    classes = (("0", "0123456789"), ("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"), ("A", "ABCDEF"), ("G", "GHIJKLMNOPQRSTUVWXYZ"))
    return value.translate({ord(c): name for name, group in classes for c in group})


def prefix_tree(values: Iterable[str]) -> State:
    root = State()
    for value in values:
        state = root
        for symbol in symbols(value):
            state.visits += 1
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.visits += 1
        state.ends += 1
    return root


def compatible(a: State, b: State, alpha: float) -> bool:
    """Whether the continuations of both states agree within Hoeffding's bound, in all shared successors."""
    pending = [(a, b)]
    while pending:
        a, b = pending.pop()
        if not a.visits or not b.visits:
            continue
        bound = math.sqrt(0.5 * math.log(2 / alpha)) * (a.visits**-0.5 + b.visits**-0.5)
        if any(abs(a.count(s) / a.visits - b.count(s) / b.visits) > bound for s in {END, *a.counts, *b.counts}):
            return False
        pending += [(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys() if a.next[s] is not a]
    return True


def fold(into: State, tree: State) -> None:
    """Add the counts of ``tree``, a part of the prefix tree that was not merged yet, to the automaton."""
    pending = [(into, tree)]
    while pending:
        into, tree = pending.pop()
        into.visits += tree.visits
        into.ends += tree.ends
        for symbol, n in tree.counts.items():
            into.counts[symbol] = into.counts.get(symbol, 0) + n
            if symbol in into.next:
                pending.append((into.next[symbol], tree.next[symbol]))
            else:
                into.next[symbol] = tree.next[symbol]


def infer(values: Iterable[str], alpha: float = 0.01) -> State:
    """The automaton of ``values``: each state next to a settled one is merged with the first settled state
    that it is compatible with, or else becomes settled itself."""
    root = prefix_tree(values)
    settled, known = [root], {id(root)}
    while edge := next(((s, c) for s in settled for c in sorted(s.next) if id(s.next[c]) not in known), None):
        source, symbol = edge
        state = source.next[symbol]
        for other in settled:
            if compatible(other, state, alpha):
                source.next[symbol] = other
                fold(other, state)
                break
        else:
            settled.append(state)
            known.add(id(state))
    return root


def log_likelihood(root: State, value: str) -> float:
    """Mean log-probability of a character of ``value``, smoothed for symbols that a state has not seen."""
    state, total = root, 0.0
    text = symbols(value)
    for symbol in text:
        seen = state.count(symbol) if state else 0
        total += math.log((seen + 0.1) / ((state.visits if state else 0) + 1))
        state = state.next.get(symbol) if state else None
    return total / max(1, len(text))


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Matches of the patterns: kind, start, end and the value whose length counts."""
    return [
        (kind, m.start(), m.end(), m.group(group))
        for kind, pattern, group, least in PATTERNS
        for m in pattern.finditer(text)
        if len(m.group(group)) >= least
    ]


def all_spans(text: str) -> list[tuple[str, int, int, str]]:
    """The matches of the patterns, and as candidates (kind ``format``) the other runs that hold a digit."""
    found = base_spans(text)
    for m in RUN.finditer(text):
        if any("0" <= c <= "9" for c in m.group()) and not any(s < m.end() and m.start() < e for _, s, e, _ in found):
            found.append((LEARNED, m.start(), m.end(), m.group()))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
    for batch in batches:
        found = [
            [dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in all_spans(text.as_py() or "")]
            for text in batch["text"]
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(found, spans)], names=["row", "doc_id", "spans"]
        )


def learn_formats(found: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, State], State | None]:
    """Automata of up to ``sample`` values of each kind in ``found`` (kind, value), picked by their hash, and
    the automaton of the ordinary runs."""
    automata = {}
    for kind in (*KINDS, LEARNED):
        values = found.where(F.col("kind") == kind).select("value").distinct()
        picked = [r.value for r in values.orderBy(F.xxhash64("value"), "value").limit(sample).collect()]
        if picked:
            automata[kind] = infer(picked)
    return automata, automata.pop(LEARNED, None)


def scan_secrets(docs: DataFrame, margin: float = 0.5) -> DataFrame:
    """``spans`` (kind, start, end, value) of every row of ``docs`` (doc_id, text), in text order.

    A run without a known pattern is a secret if some format makes its characters more likely, by ``margin``
    in mean log-probability, than ordinary runs do.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    scanned = stored(rows.mapInArrow(_scan, FOUND), f"{new_folder(docs.sparkSession, 'secret-scan')}/found")
    automata, ordinary = learn_formats(scanned.select(F.inline("spans")))

    @F.udf("boolean", useArrow=True)
    def is_secret(value: str) -> bool:
        best = max((log_likelihood(a, value) for a in automata.values()), default=-math.inf)
        return ordinary is not None and best > log_likelihood(ordinary, value) + margin

    learned = (
        scanned.select("row", F.inline(F.filter("spans", lambda s: s["kind"] == LEARNED)))
        .where(is_secret("value"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end", "value")).alias("learned"))
    )
    rank = {kind: i for i, kind in enumerate((*KINDS, LEARNED))}
    known = F.filter("spans", lambda s: s["kind"] != LEARNED)
    keyed = F.transform(
        F.concat(known, F.coalesce("learned", F.array())),
        lambda s: F.struct(s["start"], F.create_map(*(F.lit(x) for kv in rank.items() for x in kv))[s["kind"]], s.alias("span")),
    )
    return scanned.join(learned, "row", "left").select(
        "doc_id", F.transform(F.array_sort(keyed), lambda k: k["span"]).alias("spans")
    )


def of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern, a digest of these, and all spans as text."""
    return scan_secrets(docs).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(described(F.filter("spans", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
        described(F.col("spans")).alias("spans"),
    )


ship_by_value(__name__)
