"""Conversation repair against a plain search over all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from credscope.llm.conversation_repair import combine, digest_turns, one_row, repair_conversations, solve_stretches, write_out

WHITE = " \t\n\x0b\x0c\r"


def plain_repair(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the cheapest repair of (role, text, fault) rows, from the last row to the first."""
    after = {"": (0, "", []), "a": (0, "", [])}
    for row in [None, *rows[::-1]]:
        here = dict(after) if row is None else {}
        if row is not None:
            role, text, fault = row
            for last in ("", "s", "u", "a"):
                turn, options = ("assistant" if last == "u" else "user"), []
                if last in after:
                    options.append((3 + after[last][0], "D" + after[last][1], after[last][2]))
                if fault in ("", "truncated"):
                    keeps = role[:1] == turn[0] or (last == "" and role[:1] == "s")
                    for price, letter, name in [(2, "R", turn)] + [(0, "K", role)] * keeps:
                        cost, edits, lines = after.get(name[:1], (99, "", []))
                        options.append((cost + price + (fault != ""), letter + edits, [f"{name}:{text}", *lines]))
                if options:
                    here[last] = min(options)
        for _ in range(3):
            for last in ("", "s", "u", "a"):
                turn = "assistant" if last == "u" else "user"
                if turn[0] in here:
                    cost, edits, lines = here[turn[0]]
                    here[last] = min(here.get(last, (10 ** 9, "")), (cost + 2, "I" + edits, [turn + ":", *lines]))
        after = here
    return after[""]


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, judged = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, edits, lines = plain_repair(judged)
    numbers = {t for t, _, _ in rows if t is not None}
    roles = [r[:1] for r, _, _ in judged]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_match_a_plain_search(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Why?", "it breaks off", "", " \n", None, "Étoile. ", "Good day.\x0b", "x" * 50_000 + "."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "User"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}.")
            for c in [*range(80), None] for _ in range(rng.randint(1, 9))]
    rows += [(100, t, "user" if t % 2 else "assistant", f"{t % 500}" + ".x"[t % 7 == 0]) for t in range(1500)]
    rows += [(101, None, None, None), (102, 5, "system", "Be kind."), (103, 1, "user", "Same.")] + [(103, 1, "user", "Same.")] * 700
    frame = spark.createDataFrame([(*row, "clash") for row in rows],
                                  "conv_id long, turn long, role string, text string, id string").repartition(5)
    report, repaired = repair_conversations(frame)
    digests = {r.conv_id: r.sha256 for r in digest_turns(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in report.collect()}
    own = defaultdict(list)
    for name, *row in rows:
        own[name].append(tuple(row))
    assert got == {name: plain_report(mine) for name, mine in own.items()}
    assert repaired.columns == ["conv_id", "position", "role", "text"]


def test_no_turns_give_no_rows(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and digest_turns(repaired).collect() == []


def test_rules_give_the_same_tables_as_single_rows():
    rng = random.Random(3)
    stretches = ["".join(rng.choices("aeimdhbfj", k=rng.randint(1, 60))) for _ in range(60)] + ["e" * 255, "ei" * 100, "e"]
    for stretch, table in zip(stretches, solve_stretches(stretches)):
        single = one_row("abcdefghijklmnop".index(stretch[0]))
        for letter in stretch[1:]:
            single = combine(single, one_row("abcdefghijklmnop".index(letter)))
        plain = [[{end: (cost, write_out(edits)) for end, (cost, _, edits) in row.items()} for row in t] for t in (table, single)]
        assert plain[0] == plain[1]
