"""Repair of conversations whose turns don't alternate as they should.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns that are blank or repeat an earlier one have
to go; a turn cut off before its last sentence ends costs something to keep.
The turns are aligned with the target pattern by Wagner and Fischer's table of
edit costs. All targets end alike, so a single table from the end holds every
feasible length. A quick repair gives a first cost, and only the band of the
table that can cost no more is filled (Ukkonen). Of the lengths with the least
cost the one whose edits spell the first string wins.

Spark judges the turns and gathers no text: what an alignment reads is the
role's first letter, the fault and a digest of each turn of a conversation.
Texts meet the edits in a join, row by row.

Null roles and texts count as empty, turns without a number come first, and
turns with the same number go by digest. Only the four named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
# Costs of the edits; keeping or changing a truncated turn costs 1 more.
DELETE, REROLE, INSERT = 3, 2, 2
SOUND, TRUNCATED, GONE = 0, 1, 2
NEVER = 1 << 60
# From so many turns on the table is folded; see ``_folded``.
LONG = 1000

ROLES = {"u": "user", "a": "assistant"}
Pattern = tuple[tuple[str, int], ...]  # (role's first letter, SOUND, TRUNCATED or GONE) of each turn


def _wanted(left: int) -> str:
    """The role that stands ``left`` places before the end of any target."""
    return "a" if left % 2 else "u"


def _use(turn: tuple[str, int], role: str) -> tuple[str, int]:
    """The edit that makes ``turn`` fill a place of ``role``, and its cost."""
    letter, fault = turn
    if fault == GONE:
        return "K", NEVER
    return ("K", fault) if letter == role else ("R", fault + REROLE)


def quick_cost(pattern: Pattern) -> int:
    """The cost of one sound repair, found from left to right."""
    cost, state = 0, "start"  # then "first" after a system turn, and the role that comes next
    for letter, fault in pattern:
        if fault == GONE:
            cost += DELETE
            continue
        cost += fault
        role = "a" if state == "a" else "u"
        if letter == "s" and state == "start":
            state = "first"
        elif letter == role:
            state = "u" if role == "a" else "a"
        elif letter in ROLES:  # the turn between is missing
            cost += INSERT
            state = role
        else:
            cost += REROLE
            state = "u" if role == "a" else "a"
    return min(cost + {"a": INSERT, "first": 2 * INSERT}.get(state, 0), DELETE * len(pattern))


def _banded(pattern: Pattern) -> tuple[int, str]:
    n, most = len(pattern), quick_cost(pattern)
    width = n + most // INSERT + 1
    # table[i][k]: the cost of making the turns from i on fill the last k places.
    table = [[NEVER] * (width + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below, rest = table[i], table[i + 1] if i < n else None, n - i
        for k in range(max(0, rest - most // DELETE), min(width, rest + most // INSERT) + 1):
            cost = INSERT * k if below is None else DELETE + below[k]
            if k and below is not None:
                cost = min(cost, _use(pattern[i], _wanted(k))[1] + below[k - 1])
            row[k] = min(cost, row[k - 1] + INSERT) if k else cost
    least, found = most, []
    for length in range(0, width + 1, 2):
        starts: list[tuple[int, list[int] | None]] = [(table[0][length], None)]
        if length and any(letter == "s" for letter, _ in pattern):
            # system[i]: the same with a system turn in front, to be found from turn i on.
            system = [NEVER] * (n + 1)
            for i in range(n - 1, -1, -1):
                kept = pattern[i][1] + table[i + 1][length] if pattern[i][0] == "s" and pattern[i][1] != GONE else NEVER
                system[i] = min(DELETE + system[i + 1], kept)
            starts.append((system[0], system))
        for cost, system in starts:
            if cost < least:
                least, found = cost, []
            if cost == least:
                found.append(_trace(pattern, table, system, length))
    return least, min(found)


def _trace(pattern: Pattern, table: list[list[int]], system: list[int] | None, k: int) -> str:
    """The first string of edits that reaches the cost of the table."""
    i, n, edits = 0, len(pattern), []
    while i < n or k:
        if system is not None:
            if system[i] == DELETE + system[i + 1]:
                edits.append("D")
            else:
                edits.append("K")
                system = None
            i += 1
        elif i < n and table[i][k] == DELETE + table[i + 1][k]:
            edits.append("D")
            i += 1
        elif k and table[i][k] == INSERT + table[i][k - 1]:
            edits.append("I")
            k -= 1
        else:
            edits.append(_use(pattern[i], _wanted(k))[0])
            i, k = i + 1, k - 1
    return "".join(edits)


def _folded(pattern: Pattern) -> tuple[int, str]:
    """As ``_banded``, for very long conversations. What is left of a target
    repeats every two places, so of all lengths it is enough to know whether
    nothing, an odd or an even number of places is left; 3 stands for a system
    turn and more. The table then grows with the conversation alone."""
    n = len(pattern)
    after = {0: (), 1: (0, 2), 2: (1,), 3: (2,)}
    table = [[NEVER] * 4 for _ in range(n + 1)]

    def filled(i: int, left: int) -> tuple[str, int]:
        if left < 3:
            return _use(pattern[i], _wanted(left))
        return "K", pattern[i][1] if pattern[i][0] == "s" and pattern[i][1] != GONE else NEVER

    for i in range(n, -1, -1):
        row = table[i]
        if i == n:
            row[0] = 0
        else:
            for left in range(4):
                row[left] = min([DELETE + table[i + 1][left]] + [filled(i, left)[1] + table[i + 1][x] for x in after[left]])
        for left in (1, 2, 1):
            row[left] = min(row[left], INSERT + min(row[x] for x in after[left]))
    cost = min(table[0][x] for x in (0, 2, 3))
    # All states that the same edits can have reached; the first letter that any of them may add is next.
    i, states, edits = 0, {x for x in (0, 2, 3) if table[0][x] == cost}, []
    while not (i == n and 0 in states):
        steps: dict[str, set[int]] = {}
        for left in states:
            if i < n and table[i][left] == DELETE + table[i + 1][left]:
                steps.setdefault("D", set()).add(left)
            for x in after[left]:
                if left < 3 and table[i][left] == INSERT + table[i][x]:
                    steps.setdefault("I", set()).add(x)
                if i < n and table[i][left] == filled(i, left)[1] + table[i + 1][x]:
                    steps.setdefault(filled(i, left)[0], set()).add(x)
        edit = min(steps)
        edits.append(edit)
        states, i = steps[edit], i + (edit != "I")
    return cost, "".join(edits)


@lru_cache(1 << 14)
def _short(pattern: Pattern) -> tuple[int, str]:
    return _banded(pattern)


def align(pattern: Pattern) -> tuple[int, str]:
    """The least cost of a repair and its edits: K keep, R change the role, D
    delete, I insert; of several the first in ASCII order."""
    return _short(pattern) if len(pattern) <= 32 else _banded(pattern) if len(pattern) <= LONG else _folded(pattern)


def _judged(conversations: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return rows.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))).withColumn(
        "fault", F.when(end == "", GONE).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    )


AUDIT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,digest:string>>"
)
AUDIT_FIELDS = [
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("digest", pa.string())]))),
]


def _audit_one(turns: list[tuple]) -> dict:
    """All figures of one conversation from its (turn, role, digest, fault)."""
    seen: set[str] = set()
    faults, blank, duplicate = [], 0, 0
    for _, _, digest, fault in turns:
        blank += fault == GONE
        repeated = fault != GONE and digest in seen
        duplicate += repeated
        faults.append(GONE if repeated else fault)
        seen.add(digest)
    letters = [role[:1] for _, role, _, _ in turns]
    cost, audit = align(tuple(zip(letters, faults, strict=True)))
    result, source = [], iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(source)
        if edit != "D":
            role = turn[1] if edit == "K" else ROLES["a" if result and result[-1]["role"][:1] == "u" else "u"]
            result.append({"role": role, "digest": turn and turn[2]})
    numbers = {t[0] for t in turns if t[0] is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": blank, "duplicate": duplicate, "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:], strict=False)), "cost": cost, "audit": audit, "turns": result,
    }


def audit(conversations: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, turns by first fault,
    neighbours whose roles can't follow each other, the least cost of a repair,
    its edits, and the turns after it by role and digest."""
    kind = conversations.schema["conv_id"].dataType
    rows = _judged(conversations).select("conv_id", "turn", "role", "digest", "fault")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), *AUDIT_FIELDS])
        turns = (t for b in chain([first], batches) for t in zip(*(c.to_pylist() for c in b.columns), strict=True))
        done: list[dict] = []
        for conv_id, own in groupby(turns, key=lambda t: t[0]):
            done.append({"conv_id": conv_id, **_audit_one([t[1:] for t in own])})
            if len(done) == 2000 or len(done[-1]["turns"]) > LONG:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    whole = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return whole.mapInArrow(run, f"conv_id {kind.simpleString()}, {AUDIT}")


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns as rows: conv_id, turn (from 0), role and text;
    inserted turns are empty. ``audits`` is what ``audit`` returned."""
    texts = _judged(conversations).groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.first("text").alias("text"))
    turns = audits.select("conv_id", F.posexplode("turns").alias("turn", "t")).select("conv_id", "turn", "t.role", "t.digest")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest"))
    return turns.join(texts, same, "left").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """The figures of ``audit`` with a digest of each repaired conversation
    (``role:text`` by line)."""
    audits = audit(conversations).checkpoint()
    lines = repair(conversations, audits).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sort_array(F.collect_list(F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines")
    )
    joined = audits.drop("turns").join(lines, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    text = F.coalesce(F.array_join("lines.line", "\n"), F.lit(""))
    return joined.select(*audits.drop("turns").columns, F.sha2(text.cast("binary"), 256).alias("repaired_sha256"))
