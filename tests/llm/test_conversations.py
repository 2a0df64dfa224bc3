"""Repairs equal a plain search over made-up conversations, whole or cut into pieces."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from adlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, first string, part int"
SPACES = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    out = []
    for at, (role, text) in enumerate(rows):
        seen = text.strip(SPACES)
        out.append("blank" if not seen else "duplicate" if (role, text) in rows[:at] else "" if seen[-1] in ".!?" else "truncated")
    return out


def cheapest(rows, faults):
    """Least (cost, letters, repaired lines) over all edits, from the last turn to the first, for each last role."""

    def with_inserts(ahead):
        for _ in range(3):
            for last in ("", "s", "u", "a"):
                wanted = "a" if last == "u" else "u"
                if wanted in ahead:
                    cost, letters, lines = ahead[wanted]
                    option = (cost + 5, "I" + letters, (f"{NAMES[wanted]}:", *lines))
                    ahead[last] = min(ahead.get(last, option), option)
        return ahead

    ahead = with_inserts({"": (0, "", ()), "a": (0, "", ())})
    for (role, text), fault in reversed([*zip(rows, faults, strict=True)]):
        now = {}
        for last in ("", "s", "u", "a"):
            options = [(2, "D", last, ())]
            if fault not in ("blank", "duplicate"):
                wanted, extra = "a" if last == "u" else "u", 5 * (fault == "truncated")
                if role[:1] == wanted or role[:1] == "s" and last == "":
                    options.append((extra, "K", role[:1], (f"{role}:{text}",)))
                options.append((1 + extra, "R", wanted, (f"{NAMES[wanted]}:{text}",)))
            now[last] = min((cost + ahead[to][0], letter + ahead[to][1], lines + ahead[to][2]) for cost, letter, to, lines in options)
        ahead = with_inserts(now)
    return ahead[""]


def plain_report(turns):
    turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    rows = [(role, text) for _, role, text in turns]
    faults, numbers = faults_of(rows), {turn for turn, *_ in turns if turn is not None}
    cost, letters, lines = cheapest(rows, faults)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, letters, sha256("\n".join(lines).encode()).hexdigest()), lines


def made_up(seed):
    """Random chat turns, invented for the test, with every fault, null turns and long runs."""
    rng = random.Random(seed)
    out = {}
    for conv in range(60):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None, ""], ["user"]])
        texts = rng.choice([["Yes.", "No", "", None, " \n"], [f"Line {k}." for k in range(30)], ["Right."]])
        out[conv] = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 25))]
    return out


@pytest.mark.parametrize("turns_per_piece", [3, 4096])
def test_repairs_are_the_cheapest(spark, monkeypatch, turns_per_piece):
    monkeypatch.setattr(conversations, "PIECE_TURNS", turns_per_piece)
    talks = made_up(turns_per_piece)
    rows = [(conv, *turn, "x", 7) for conv, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(conv,) for conv in [*talks, 99, 99]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(df, named).collect()}
    want = {conv: plain_report(turns) for conv, turns in talks.items()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert got == {conv: report for conv, (report, _) in want.items()}
    lines = {}
    for r in sorted(conversations.repaired_turns(df).collect(), key=lambda r: (r.conv_id, r.place)):
        assert r.place == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines == {conv: [*lines] for conv, (_, lines) in want.items() if lines}


def test_powers_equal_single_steps():
    powers, product = conversations.Powers(), conversations.UNCHANGED
    for _ in range(1000):
        product = conversations.times(product, powers["U", 0])
    by_powers = conversations.UNCHANGED
    for matrix in powers.run("U", 1000):
        by_powers = conversations.times(by_powers, matrix)
    assert product == by_powers


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(none, none).count() == 0
    assert conversations.repaired_turns(none).count() == 0
