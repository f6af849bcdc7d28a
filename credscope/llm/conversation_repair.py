"""Repairing damaged conversations with the fewest edits.

A repaired conversation has no blank, repeated or missing turns: perhaps a
system turn, then user and assistant in turn.  Each row is reduced to a code of
its role and fault.  What a stretch of rows can do is a small table: for each
role before it and each role at its end, the least cost and the edits that
reach it.  Tables of neighbouring stretches combine like matrices, with sums
for products and the minimum for sums.

Few different stretches make up most conversations.  So a grammar is built over
the codes, whose rules stand for pairs that occur again and again (Re-Pair);
the table of a rule is computed once, from those of its two parts, and serves
all conversations.  Edits are kept as ropes, pairs of shorter ropes, and only
written out for whole stretches.  A conversation of any length is cut into
stretches that are solved apart and then joined in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.session import stored_once

STRETCH_BITS = 8
"""Stretches hold up to 2 to this power of rows."""
_WHITE = " \t\n\x0b\x0c\r"
_INITIALS = "sua"
_OK, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
_CODES = "abcdefghijklmnop"
"""One letter for each pair of role (system, user, assistant, other) and fault."""
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_INSERTS = {_START: (_START, _USER, _ASSISTANT), _SYSTEM: (_SYSTEM, _USER, _ASSISTANT), _USER: (_USER, _ASSISTANT),
            _ASSISTANT: (_ASSISTANT, _USER)}
"""What the last role becomes after no, one or two inserted turns."""
_ENDING = {_START: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}

Table = list[dict[int, tuple[int, int, object]]]
"""For each last role before a stretch: last role after it -> (cost, order of the edits among these, edits)."""


def _ranked(row: dict[int, tuple[int, tuple, object]]) -> dict[int, tuple[int, int, object]]:
    order = sorted(row, key=lambda end: row[end][1])
    return {end: (row[end][0], rank, row[end][2]) for rank, end in enumerate(order)}


def one_row(code: int) -> Table:
    """The table of one row.  Inserted turns come before the row that needs them."""
    role, fault = divmod(code, 4)
    table = []
    for before in range(4):
        row = {before: (3, ("D",), "D")}
        for inserts, last in enumerate(_INSERTS[before] if fault in (_OK, _TRUNCATED) else ()):
            turn = _ASSISTANT if last == _USER else _USER
            options = [(turn, 2, "R")]
            if role + 1 == turn or (role + 1 == _SYSTEM and last == _START):
                options.append((role + 1, 0, "K"))
            for end, price, letter in options:
                edits, cost = "I" * inserts + letter, 2 * inserts + price + (fault == _TRUNCATED)
                row[end] = min(row.get(end, (99, ())), (cost, (edits,), edits), key=lambda option: option[:2])
        table.append(_ranked(row))
    return table


def combine(first: Table, second: Table) -> Table:
    """The table of two neighbouring stretches: least cost, then the edits that come first in the alphabet.

    Edits of a stretch end with its last row, so none begins with another's.
    Their order is therefore that of their first halves, then of their second ones.
    """
    table = []
    for row in first:
        best: dict[int, tuple] = {}
        for middle, (cost, rank, edits) in row.items():
            for end, (more, after, rest) in second[middle].items():
                option = (cost + more, (rank, after), (edits, rest))
                if end not in best or option[:2] < best[end][:2]:
                    best[end] = option
        table.append(_ranked(best))
    return table


def write_out(rope: object) -> str:
    """The text of a rope."""
    parts, waiting = [], [rope]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            parts.append(node)
        else:
            waiting += node[::-1]
    return "".join(parts)


def pair_grammar(symbols: np.ndarray, first_rule: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """``symbols`` with repeated pairs replaced by rules, and the two parts of each rule; -1 ends a sequence.

    In each round the most frequent pairs are replaced, as long as no symbol
    is the left part of one and the right part of another, so that they can't overlap.
    """
    rules: list[tuple[int, int]] = []
    while True:
        width = first_rule + len(rules)
        keys = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * width + symbols[1:], -1)
        found, counts = np.unique(keys[keys >= 0], return_counts=True)
        lefts, rights, chosen = set(), set(), {}
        for i in np.argsort(-counts, kind="stable"):
            left, right = divmod(int(found[i]), width)
            if counts[i] < 2:
                break
            if left != right and left not in rights and right not in lefts or not chosen:
                chosen[int(found[i])] = width + len(chosen)
                rules.append((left, right))
                lefts.add(left)
                rights.add(right)
                if left == right:
                    break
        if not chosen:
            return symbols, rules
        names = np.array(sorted(chosen))
        at = np.flatnonzero(np.isin(keys, names))
        if len(names) == 1 and names[0] % (width + 1) == 0:
            run = np.cumsum(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = np.array([chosen[n] for n in names.tolist()])[np.searchsorted(names, keys[at])]
        symbols = np.delete(symbols, at + 1)


def solve_stretches(stretches: list[str]) -> list[Table]:
    """The table of each stretch of codes, with the edits still as ropes."""
    distinct = list(dict.fromkeys(stretches))
    letters = np.frombuffer("\n".join([*distinct, ""]).encode(), np.uint8).astype(np.int64) - ord(_CODES[0])
    deleted = (letters >= 0) & np.isin(letters % 4, (_BLANK, _DUPLICATE))
    symbols, rules = pair_grammar(np.where(letters < 0, -1, np.where(deleted, _BLANK, letters)), len(_CODES))
    tables = [one_row(code) for code in range(len(_CODES))]
    for left, right in rules:
        tables.append(combine(tables[left], tables[right]))
    solved, ends = {}, np.flatnonzero(symbols < 0)
    for stretch, start, end in zip(distinct, [0, *(ends + 1)], ends):
        level = [tables[s] for s in symbols[start:end]]
        while len(level) > 1:
            level = [combine(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        solved[stretch] = level[0]
    return [solved[s] for s in stretches]


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            tables = [[{"before": before, "end": end, "cost": cost, "rank": rank, "edits": write_out(edits)}
                       for before, row in enumerate(table) for end, (cost, rank, edits) in row.items()]
                      for table in solve_stretches(batch["codes"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.list_(pa.struct(
                [("before", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()),
                 ("edits", pa.string())])))], [*batch.schema.names, "table"])


def _join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, edits and role breaks of each conversation from its stretches, which come in order."""
    id_type, here, state, breaks, last = None, None, None, 0, ""

    def finished() -> dict:
        cost, _, edits, end = min((cost + 2 * len(_ENDING[end]), rank, edits, end)
                                  for end, (cost, rank, edits) in state[0].items())
        return {"id": here, "cost": cost, "audit": write_out(edits) + _ENDING[end], "illegal": breaks}

    for batch in batches:
        id_type, done = batch.schema.field("id").type, []
        for row in batch.to_pylist():
            if state is None or row["id"] != here:
                done += [finished()] if state else []
                here, state, breaks, last = row["id"], [{_START: (0, 0, "")}], 0, ""
            table: Table = [{}, {}, {}, {}]
            for entry in row["table"]:
                table[entry["before"]][entry["end"]] = (entry["cost"], entry["rank"], entry["edits"])
            state = combine(state, table)
            roles = last + "".join((_INITIALS + "-")[_CODES.index(code) // 4] for code in row["codes"])
            breaks += sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
            last = roles[-1]
        yield _rows(done, id_type)
    if state:
        yield _rows([finished()], id_type)


def _rows(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([("id", id_type), ("cost", pa.int64()), ("audit", pa.string()),
                                                       ("illegal", pa.int64())]))


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's edits come before its rows, as the text of a row at -1."""
    here, edits, role, position, out = None, "", "", 0, []

    def add(name: str, text: str) -> None:
        nonlocal role, position
        out.append((here, position, name, text))
        role, position = name[:1], position + 1

    def insert() -> None:
        nonlocal edits_at
        while edits[edits_at:edits_at + 1] == "I":
            add("assistant" if role == "u" else "user", "")
            edits_at += 1

    edits_at, schema = 0, None
    for batch in batches:
        schema = pa.schema([("id", batch.schema.field("id").type), ("position", pa.int64()), ("role", pa.string()),
                            ("text", pa.string())])
        for name, at, own_role, text in zip(*(batch[c].to_pylist() for c in ("id", "at", "role", "text"))):
            if at < 0:
                insert()
                here, edits, edits_at, role, position = name, text, 0, "", 0
                continue
            insert()
            letter, edits_at = edits[edits_at], edits_at + 1
            if letter == "K":
                add(own_role, text)
            elif letter == "R":
                add("assistant" if role == "u" else "user", text)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else
                                         [pa.array([], f.type) for f in schema], schema=schema)
        out.clear()
    insert()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    here, digest, schema = None, None, None
    for batch in batches:
        schema, done = pa.schema([("id", batch.schema.field("id").type), ("sha256", pa.string())]), []
        for name, role, text in zip(*(batch[c].to_pylist() for c in ("id", "role", "text"))):
            if digest is None or name != here:
                done += [{"id": here, "sha256": digest.hexdigest()}] if digest else []
                here, digest = name, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"id": here, "sha256": digest.hexdigest()}], schema)


def _ordered(turns: DataFrame) -> DataFrame:
    """The rows with their place ``at`` in the order of conversation, turn, role and text, and their codes but for repeats."""
    spread = turns.repartitionByRange("id", "turn", "role", F.substring("text", 1, 32))
    rows = stored_once(spread.sortWithinPartitions("id", "turn", "role", "text")
                       .withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
    written = F.rtrim("text", F.lit(_WHITE))
    fault = F.when(written == "", _BLANK).when(F.substring(written, -1, 1).isin(".", "!", "?"), _OK).otherwise(_TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == letter, i) for i, letter in enumerate(_INITIALS)], F.lit(len(_INITIALS)))
    return rows.withColumn("role_code", role).withColumn("fault", fault)


def _with_repeats(rows: DataFrame) -> DataFrame:
    """(id, at, role_code, fault) with the fault of rows whose role and text came earlier in the conversation."""
    said = rows.select("id", "at", "role_code", "fault", F.xxhash64("role", "text").alias("key"),
                       F.xxhash64(F.lit(1), "role", "text").alias("print"))
    again = stored_once(said.groupBy("id", "key", "print").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select(F.col("id").alias("of"), "key", "print", "first"), "repeated-turns")
    repeat = (F.col("at") > F.col("first")) & (F.col("fault") != _BLANK)
    return said.join(again, said["id"].eqNullSafe(again["of"]) & (said["key"] == again["key"])
                     & (said["print"] == again["print"]), "left") \
        .select("id", "at", "role_code", F.when(repeat, _DUPLICATE).otherwise(F.col("fault")).alias("fault"))


def _count(fault: int, name: str) -> Column:
    return F.count_if(F.col("fault") == fault).alias(name)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    The report has a row per conversation: (id, gaps, blank, duplicate,
    truncated, illegal, cost, audit).  ``gaps`` counts turn numbers missing
    between the first and the last.  A row's first fault counts: blank (white
    space only), duplicate (same role and text earlier), truncated (not ended
    by ``.``, ``!`` or ``?``).  ``illegal`` counts neighbours other than system
    and user, user and assistant, or assistant and user, by the first letters of their roles.

    ``audit`` has a letter per edit: K keeps a row, R (cost 2) makes it a user
    or assistant turn, D (3) deletes it, as blank and duplicate rows must be,
    and I (2) inserts an empty user or assistant turn.  A truncated row that
    stays costs 1.  Of equally cheap repairs, the first in the alphabet is taken.  The result is empty, or
    an optional system turn and then pairs of user and assistant turns.

    The second table has the repaired turns (id, position, role, text), each conversation
    in order within one partition; those left empty have none.

    Rows are taken by turn, nulls first, then role and text.  A null role or
    text reads as one space.  Rows with a null id form one conversation.  Other columns are not read.
    """
    space = F.lit(" ")
    rows = _ordered(turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                                 F.coalesce(F.col(role_col), space).alias("role"),
                                 F.coalesce(F.col(text_col), space).alias("text")))
    coded = stored_once(_with_repeats(rows), "coded-turns")
    letter = F.substring(F.lit(_CODES), F.col("role_code") * 4 + F.col("fault") + 1, F.lit(1))
    in_order = F.array_sort(F.collect_list(F.struct("at", letter.alias("code"))))
    id_type = rows.schema["id"].dataType.simpleString()
    solved = coded.groupBy("id", F.shiftright("at", STRETCH_BITS).alias("stretch")) \
        .agg(F.array_join(F.transform(in_order, lambda row: row["code"]), "").alias("codes")) \
        .mapInArrow(_solve, f"id {id_type}, stretch long, codes string, "
                            "table array<struct<before:int,end:int,cost:long,rank:int,edits:string>>")
    plans = stored_once(solved.repartition("id").sortWithinPartitions("id", "stretch")
                        .mapInArrow(_join, f"id {id_type}, cost long, audit string, illegal long"), "repair-plans")

    faults = coded.groupBy("id").agg(_count(_BLANK, "blank"), _count(_DUPLICATE, "duplicate"), _count(_TRUNCATED, "truncated"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    report = plans
    for counts in (faults, gaps):
        counts = counts.withColumnRenamed("id", "of")
        report = report.join(counts, report["id"].eqNullSafe(counts["of"])).drop("of")
    report = report.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = plans.select("id", F.lit(-1).cast("long").alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    repaired = edits.union(rows.select("id", "at", "role", "text")).repartition("id").sortWithinPartitions("id", "at") \
        .mapInArrow(_edit, f"id {id_type}, position long, role string, text string")
    return report, repaired.withColumnRenamed("id", id_col)


def digest_turns(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, sha256) of each repaired conversation's lines ``role:text``, read in order without gathering them."""
    rows = repaired.withColumnRenamed(id_col, "id")
    return rows.mapInArrow(_digest, f"id {rows.schema['id'].dataType.simpleString()}, sha256 string") \
        .withColumnRenamed("id", id_col)
