"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation may start with a system turn and then alternates between user and assistant, ending with
the assistant. A turn is at fault if it is blank, repeats an earlier turn or stops in the middle of a sentence. Edits
are K(eep), R(erole), D(elete) and I(nsert an empty turn); blank and repeated turns must go, a kept truncated turn costs
extra. Of the cheapest sequences of edits, the one whose letters come first in ASCII order is taken.

Only the role and the fault of a turn matter for its edit. One turn is a min-plus matrix of the costs to get from one
state of the conversation to another, and a run of n equal turns is the n-th power of that matrix, composed of cached
binary powers. The matrices run backward to find the cheapest completion, then the choices are unrolled forward.

Turns are sorted by ranges and cut into pieces of bounded size. Most conversations are one piece and stay where they
are. Only the few others are dealt out again: the matrices of their pieces are multiplied, and their turns stream
through one task in order, as the hash of a conversation needs, one piece at a time.

Defined cases: a null role or text counts as one space; turns are ordered by turn number (null first), then role and
text; repeated rows are repeated turns; a conversation without turns has no edits; rows with a null conv_id form a
conversation; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.llm.storage import new_folder, small_side, stored

PIECE_TURNS = 4096
PIECE_CHARS = 1 << 20

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 50

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
BLANK, DUPLICATE = "b", "d"

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
SPACES = " \t\n\x0b\x0c\r"

PIECES = "conv_id long, part int, number int, whole boolean, symbols string, turns array<long>, roles array<string>, texts array<string>"
AHEAD = "part int, number int, ahead array<long>"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, place long, edit string, role string, text string"

Matrix = tuple[tuple[int, ...], ...]


def times(left: Matrix, right: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through both."""
    return tuple(tuple(min(a + b for a, b in zip(row, column, strict=True)) for column in zip(*right, strict=True)) for row in left)


def before(matrix: Matrix, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each state to the end, given the costs ``ahead`` that remain after ``matrix``."""
    return tuple(min(a + b for a, b in zip(row, ahead, strict=True)) for row in matrix)


def _matrix(moves: dict[tuple[int, int], int]) -> Matrix:
    return tuple(tuple(moves.get((a, b), NEVER) for b in range(4)) for a in range(4))


UNCHANGED = _matrix({(s, s): 0 for s in range(4)})
INSERTED = _matrix({(s, s): 0 for s in range(4)} | {(s, FOLLOWING[s]): INSERT for s in range(4)})
INSERTED = times(INSERTED, INSERTED)  # never more than two inserts in a row
END = before(INSERTED, (0, NEVER, NEVER, 0))


def symbol_of(role: str, text: str, repeated: bool) -> str:
    """Role and first fault of a turn as one letter: b(lank), d(uplicate), or the role (s, u, a or o for any other), as
    a capital if the text is truncated."""
    if not VISIBLE.search(text):
        return BLANK
    if repeated:
        return DUPLICATE
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial if text.rstrip(SPACES)[-1] in ".!?" else initial.upper()


def edits_of(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn in ``state``: letter, next state and cost, letters in ASCII order."""
    yield "D", state, DELETE
    if symbol not in (BLANK, DUPLICATE):
        extra, role = TRUNCATED if symbol.isupper() else 0, symbol.lower()
        if role == "s" and state == START:
            yield "K", SYSTEM, extra
        elif role == ROLES[FOLLOWING[state]][0]:
            yield "K", FOLLOWING[state], extra
        yield "R", FOLLOWING[state], REROLE + extra


class Powers(dict):
    """Matrices of runs of equal turns by (symbol, k): the costs of 2**k of them."""

    def __missing__(self, key: tuple[str, int]) -> Matrix:
        symbol, k = key
        if k:
            self[key] = times(self[symbol, k - 1], self[symbol, k - 1])
        else:
            moves: dict[tuple[int, int], int] = {}
            for state in range(4):
                for _, to, cost in edits_of(symbol, state):
                    moves[state, to] = min(cost, moves.get((state, to), NEVER))
            self[key] = times(INSERTED, _matrix(moves))
        return self[key]

    def run(self, symbol: str, n: int) -> Iterator[Matrix]:
        """Matrices whose product is that of ``n`` equal turns."""
        return (self[symbol, k] for k in range(n.bit_length()) if n >> k & 1)


def runs_of(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(same))) for symbol, same in groupby(symbols)]


def chosen_edits(symbols: str, ahead: tuple[int, ...], state: int, powers: Powers) -> tuple[str, int]:
    """The edits for consecutive turns from ``state`` on, given the costs that remain after them, and the last state."""
    runs, costs = runs_of(symbols), [ahead]
    for symbol, n in reversed(runs):
        for matrix in powers.run(symbol, n):
            ahead = before(matrix, ahead)
        costs.append(ahead)
    edits = []
    for (symbol, n), after in zip(runs, reversed(costs[:-1]), strict=True):
        steps = [after]
        for _ in range(n):
            steps.append(before(powers[symbol, 0], steps[-1]))
        while len(steps) > 1:
            here, after = steps[-1][state], steps[-2]
            options = [(letter, to) for letter, to, cost in edits_of(symbol, state) if cost + after[to] == here]
            if steps[-1][FOLLOWING[state]] + INSERT == here:
                options.append(("I", FOLLOWING[state]))
            letter, to = min(options)
            edits.append(letter)
            state = to
            if letter != "I":
                steps.pop()
    return "".join(edits), state


def closing_edits(state: int) -> str:
    """Inserts that complete a conversation after its last turn."""
    return {SYSTEM: "II", USER: "I"}.get(state, "")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted turns into pieces: at most ``PIECE_TURNS`` turns, or about ``PIECE_CHARS`` characters, of one
    conversation. A conversation is known to be ``whole`` if it is one piece and others stand before and after it, as
    the first and the last one of a task may go on in other tasks."""
    part, number, last, first_id, done, held = TaskContext.get().partitionId(), 0, None, None, [], 0
    piece: dict = {}
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "first")), strict=True):
            conv_id, turn, role, text, first = row
            same = last is not None and conv_id == last[0]
            if not same or len(piece["turns"]) >= PIECE_TURNS or piece["size"] >= PIECE_CHARS:
                if last is None:
                    first_id = conv_id
                else:
                    piece["whole"] = not same and not piece["goes_on"] and last[0] != first_id
                    done.append(piece)
                    held += piece["size"]
                    if held >= PIECE_CHARS or len(done) >= 1000:
                        yield pa.RecordBatch.from_pylist(done, PIECE_SCHEMA)
                        done, held = [], 0
                piece = {"conv_id": conv_id, "part": part, "number": number, "whole": False, "goes_on": same, "size": 0}
                piece |= {"symbols": "", "turns": [], "roles": [], "texts": []}
                number += 1
            repeated = row == last or first is not None and first["turn"] != turn
            piece["symbols"] += symbol_of(role, text, repeated)
            piece["turns"].append(turn)
            piece["roles"].append(role)
            piece["texts"].append(text)
            piece["size"] += len(text)
            last = row
    if piece:
        yield pa.RecordBatch.from_pylist([*done, piece], PIECE_SCHEMA)


PIECE_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("whole", pa.bool_()),
        ("symbols", pa.string()),
        ("turns", pa.list_(pa.int64())),
        ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
    ]
)


def _piece_matrices(symbols: pd.Series) -> pd.Series:
    """The matrix of each piece, row by row."""
    powers = Powers()

    def one(text: str) -> list[int]:
        matrix = UNCHANGED
        for symbol, n in runs_of(text):
            for power in powers.run(symbol, n):
                matrix = times(matrix, power)
        return [cost for row in matrix for cost in row]

    return symbols.map(one)


def _completions(pieces: pd.DataFrame) -> pd.DataFrame:
    """The costs that remain after each piece of a conversation, in ``ahead``."""
    pieces, ahead, out = pieces.sort_values(["part", "number"], ascending=False), END, []
    for matrix in pieces["matrix"]:
        out.append(list(ahead))
        ahead = before(tuple(tuple(int(cost) for cost in row) for row in matrix.reshape(4, 4)), ahead)
    return pieces[["part", "number"]].assign(ahead=out)


@dataclass
class Conversation:
    """What is known of a conversation after the pieces read so far."""

    conv_id: int | None
    state: int = START
    place: int = 0
    counts: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0))
    first_turn: int | None = None
    last_turn: int | None = None
    n_turns: int = 0
    last_initial: str | None = None
    audit: list = field(default_factory=list)
    digest: object = field(default_factory=sha256)

    def count(self, piece: dict) -> None:
        for symbol, turn, role in zip(piece["symbols"], piece["turns"], piece["roles"], strict=True):
            self.counts["blank"] += symbol == BLANK
            self.counts["duplicate"] += symbol == DUPLICATE
            self.counts["truncated"] += symbol.isupper()
            if self.last_initial is not None:
                self.counts["illegal"] += self.last_initial + role[:1] not in LEGAL_PAIRS
            self.last_initial = role[:1]
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.n_turns = turn, self.n_turns + 1

    def edited(self, edits: str, piece: dict) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn that stays or is new; adds up the cost."""
        turns = iter(zip(piece["symbols"], piece["roles"], piece["texts"], strict=True))
        for letter in edits:
            symbol, role, text = (" ", "", "") if letter == "I" else next(turns)
            self.counts["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
            if letter == "D":
                continue
            self.counts["cost"] += TRUNCATED * symbol.isupper()
            self.state = SYSTEM if letter == "K" and role[:1] == "s" else FOLLOWING[self.state]
            yield letter, role if letter == "K" else ROLES[self.state], text

    def report(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        audit, digest = "".join(self.audit), self.digest.hexdigest()
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": audit, "repaired_sha256": digest}


def _walked(pieces: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list[tuple[str, str, str]], bool]]:
    """Each piece of each conversation in order, with its turns after the edits, and whether it is the last."""
    powers, now, nothing = Powers(), None, {"symbols": "", "roles": [], "texts": []}
    for batch in pieces:
        for piece in batch.to_pylist():
            if now is None or piece["conv_id"] != now.conv_id or piece["whole"]:
                if now:
                    yield now, [*now.edited(closing_edits(now.state), nothing)], True
                now = Conversation(piece["conv_id"])
            now.count(piece)
            edits, _ = chosen_edits(piece["symbols"], tuple(piece["ahead"]), now.state, powers)
            now.audit.append(edits)
            yield now, [*now.edited(edits, piece)], False
    if now:
        yield now, [*now.edited(closing_edits(now.state), nothing)], True


def _reported(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, REPORT.split(", "))])
    rows: list[dict] = []
    for conversation, turns, last in _walked(pieces):
        for _, role, text in turns:
            conversation.digest.update(f"{chr(10) if conversation.place else ''}{role}:{text}".encode())
            conversation.place += 1
        if last:
            conversation.audit.append("I" * len(turns))
            rows.append(conversation.report())
        if len(rows) >= 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _rewritten(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, turns, _ in _walked(pieces):
        if turns:
            places = range(conversation.place, conversation.place + len(turns))
            conversation.place += len(turns)
            letters, roles, texts = zip(*turns, strict=True)
            ids = pa.array([conversation.conv_id] * len(turns), pa.int64())
            columns = [ids, pa.array(places, pa.int64()), pa.array(letters), pa.array(roles), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "edit", "role", "text"])


def _edited(turns: DataFrame, function, schema: str) -> DataFrame:
    """Cut ``turns`` into pieces and apply ``function`` to the pieces of each conversation in order."""
    folder = new_folder(turns.sparkSession, "conversations")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # Two hashes of 64 bits name what is said by whom in which conversation.
    rows = rows.withColumns({"one": F.xxhash64("conv_id", "role", "text"), "two": F.xxhash64("text", "role", "conv_id")})
    said = rows.groupBy("one", "two").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
    repeated = small_side(said.where("n > 1").drop("n"), f"{folder}/repeated")
    ordered = (
        rows.join(repeated, ["one", "two"], "left")
        .select("conv_id", "turn", "role", "text", "first")
        .repartitionByRange("conv_id", "turn", "role")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    pieces = stored(ordered.mapInArrow(_cut, PIECES), f"{folder}/pieces")
    whole = pieces.where("whole").withColumn("ahead", F.array(*map(F.lit, END)).cast("array<long>"))
    parts = pieces.where("not whole")
    matrices = parts.select("conv_id", "part", "number", F.pandas_udf(_piece_matrices, "array<long>")("symbols").alias("matrix"))
    ahead = small_side(matrices.groupBy("conv_id").applyInPandas(_completions, AHEAD), f"{folder}/ahead")
    in_order = parts.join(ahead, ["part", "number"]).repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return whole.mapInArrow(function, schema).unionAll(in_order.mapInArrow(function, schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of all conversations after the edits: conv_id, place, the edit that each
    turn has seen (K, R or I), role and text."""
    return _edited(turns, _rewritten, TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a hash of the repaired ``role:text`` lines of each conversation named in ``conversations``
    (conv_id): missing turn numbers (``gaps``), blank, duplicate and truncated turns, neighbours whose roles can't follow
    each other (``illegal``), the ``cost`` of the edits and their letters in order (``audit``)."""
    found = _edited(turns, _reported, REPORT)
    wanted = conversations.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    empty = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    columns = [F.coalesce(name, F.lit(empty.get(name, 0))).alias(name) for name in found.columns[1:]]
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(F.col("wanted").alias("conv_id"), *columns)


ship_by_value(__name__)
