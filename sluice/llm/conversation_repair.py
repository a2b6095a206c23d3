"""Conversations brought into the order system?, then user and assistant in turn.

Every conversation's turns are aligned with the strings of the grammar ``(s?(ua)+)?`` by
edit distance: a turn is kept, given the other role or deleted, and empty turns are
inserted.  For each length that the target can have, a Wagner-Fischer table is filled
within the band of diagonals that the cheapest edits so far leave open (Ukkonen), and the
cheapest edits win; of equally cheap ones, those whose initials sort first.

Long conversations are aligned block by block.  Past a block, all that matters is the last
role written, so the cheapest edits for each such role are carried on, and turns are given
out as soon as those agree on them.  A task holds a few blocks of one conversation, never
the whole of it.

Defined cases: a null role counts as an empty one and a null text as blank; turns without
a number come first; turns of one number are ordered by role and text; repeated rows are
duplicates; rows without a conversation id form a conversation; an empty table gives an
empty result; other columns are not carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import text_of

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free
SPACES = " \t\n\x0b\f\r"
BLOCK = 16
BATCH_BYTES = 1 << 22

_TURNS = [("place", pa.int64()), ("turn", pa.int64()), ("was", pa.string()), ("fault", pa.string()),
          ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
_AUDITS = [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired_sha256", pa.string())]
_DDL = {pa.int64(): "bigint", pa.string(): "string"}


def _target(last: str, head: str, size: int) -> str:
    """Roles that may follow ``last``, starting with ``head`` if it is given."""
    turns = "au" if (head or last) == "u" else "ua"
    return (head + turns * size)[:size]


def _shift(places: int) -> int:
    """The least cost of writing so many turns more (or fewer) than were read."""
    return INSERT * places if places > 0 else -DELETE * places


def _align(turns: list[str], target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``target`` for at most ``limit``.

    A turn is its role's initial and its fault's (or a blank).
    """
    n, m = len(turns), len(target)
    band = [k for k in range(-n, m + 1) if _shift(k) + _shift(m - n - k) <= limit]
    if not band:
        return None
    costs: list[dict[int, int]] = [{} for _ in range(n + 2)]  # of what is left, by turn and place in the target

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """(cost to the end, initial, next turn, next place), the initials in order."""
        if i < n and j in costs[i + 1]:
            yield costs[i + 1][j] + DELETE, "D", i + 1, j
        if j < m and target[j] != "s" and j + 1 in costs[i]:
            yield costs[i][j + 1] + INSERT, "I", i, j + 1
        if i < n and j < m and turns[i][1] not in "bd" and j + 1 in costs[i + 1]:
            cost = costs[i + 1][j + 1] + TRUNCATED * (turns[i][1] == "t")
            if turns[i][0] == target[j]:
                yield cost, "K", i + 1, j + 1
            elif target[j] != "s":
                yield cost + REROLE, "R", i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            least = 0 if (i, j) == (n, m) else min((e[0] for e in edits(i, j)), default=None)
            if least is not None:
                costs[i][j] = least
    if 0 not in costs[0]:
        return None
    i = j = 0
    audit = ""
    while (i, j) != (n, m):
        here = costs[i][j]
        _, initial, i, j = next(e for e in edits(i, j) if e[0] == here)
        audit += initial
    return costs[0][0], audit


@lru_cache(maxsize=1 << 16)
def align_block(block: str, last: str) -> dict[str, tuple[int, str]]:
    """Cost and initials of the cheapest edits of a block, by the last role written after it."""
    turns = [block[i:i + 2] for i in range(0, len(block), 2)]
    best: dict[str, tuple[int, str]] = {}
    for size in sorted(range(2 * len(turns) + 3), key=lambda size: abs(size - len(turns))):
        for head in ("", "s") if size and not last else ("",):
            target = _target(last, head, size)
            end = target[-1:] or last
            limit = best[end][0] if end in best else _shift(-len(turns)) + _shift(size)
            found = _align(turns, target, limit)
            if found:
                best[end] = min(best.get(end, found), found)
    return best


def _settle(turns: Iterable[tuple], block: int) -> Iterator[tuple[str, tuple | None]]:
    """(initial of the edit, turn or nothing) in order, for the turns of one conversation."""
    turns, held = iter(turns), []
    states = {"": (0, "")}  # cost and open edits, by the last role written
    while rows := list(islice(turns, block)):
        held += rows
        roles = (r[2][:1] if r[2][:1] in ("s", "u", "a") else "-" for r in rows)
        symbols = "".join(role + (r[4] or " ")[0] for role, r in zip(roles, rows))
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, open_edits) in states.items():
            for end, (more, audit) in align_block(symbols, last).items():
                found = cost + more, open_edits + audit
                after[end] = min(after.get(end, found), found)
        # One more edit, an insertion at most, makes up for any other last role than "a".
        states = {end: s for end, s in after.items() if s[0] <= after["a"][0] + INSERT}
        settled = commonprefix([s[1] for s in states.values()])
        for initial in settled:
            yield initial, None if initial == "I" else held.pop(0)
        states = {end: (cost, audit[len(settled):]) for end, (cost, audit) in states.items()}
    for initial in min(s for end, s in states.items() if end in ("", "a"))[1]:
        yield initial, None if initial == "I" else held.pop(0)


def _repaired(key: object, turns: Iterable[tuple], block: int) -> Iterator[tuple]:
    last = ""
    for place, (initial, row) in enumerate(_settle(turns, block)):
        _, turn, was, text, fault = row or (key, None, None, "", None)
        role = {"D": None, "K": was}.get(initial, "assistant" if last == "u" else "user")
        last = role[:1] if role else last
        edit = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}[initial]
        yield key, place, turn, was, fault, edit, role, text


def _audited(key: object, turns: Iterable[tuple]) -> Iterator[tuple]:
    n = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    known, least, most, illegal, cost, before, first = 0, None, None, 0, 0, None, True
    initials, digest = [], sha256()
    for _, _, turn, was, fault, edit, role, text in turns:
        if edit != "insert":
            if fault:
                n[fault] += 1
            if turn is not None and turn != most:
                known, least, most = known + 1, turn if least is None else least, turn
            illegal += before is not None and before[:1] + was[:1] not in ("su", "ua", "au")
            before = was
        cost += {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
        cost += TRUNCATED * (fault == "truncated" and edit != "delete")
        initials.append(edit[0].upper())
        if role is not None:
            digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
            first = False
    yield key, most - least + 1 - known if known else 0, *n.values(), illegal, cost, "".join(initials), digest.hexdigest()


def _by_key(rows: DataFrame, work: Callable[[object, Iterable[tuple]], Iterator[tuple]],
            columns: list[tuple[str, pa.DataType]]) -> DataFrame:
    """``work`` over the rows of each key, which stand together in a partition, as a stream."""
    key = rows.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *columns])

        def table(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

        def stream() -> Iterator[tuple]:
            batch = first
            while batch is not None:
                yield from zip(*(c.to_pylist() for c in batch.columns))
                batch = next(batches, None)

        out, size = [], 0
        for value, group in groupby(stream(), key=itemgetter(0)):
            for row in work(value, group):
                out.append(row)
                size += 100 + len(row[-1])
                if size > BATCH_BYTES:
                    yield table(out)
                    out, size = [], 0
        if out:
            yield table(out)

    ddl = ", ".join([f"`{key.name}` {key.dataType.simpleString()}", *(f"{n} {_DDL[t]}" for n, t in columns)])
    return rows.mapInArrow(run, ddl)


def repair_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", block: int = BLOCK) -> DataFrame:
    """Every turn with its fault and edit, and the inserted ones, in order within a partition.

    ``was`` is the role before and ``role`` the one after, null for a deleted turn; ``place``
    counts the rows of a conversation.  The turns of a conversation stay together.
    """
    rows = conversations.select(F.col(key), F.col(turn).cast("long").alias("turn_"), text_of(role).alias("role_"),
                                text_of(text).alias("text_")).repartition(key)
    again = F.row_number().over(Window.partitionBy(key, "role_", "text_").orderBy("turn_")) > 1
    end = F.right(F.rtrim(F.col("text_"), F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(*".!?"), "truncated")
    rows = rows.withColumn("again", again).withColumn("fault", fault).drop("again")
    return _by_key(rows.sortWithinPartitions(key, "turn_", "role_", "text_"),
                   lambda value, turns: _repaired(value, turns, block), _TURNS)


def audit_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``: faults, cost, edits and a digest.

    ``gaps`` counts missing turn numbers and ``illegal`` the neighbours whose roles may not
    follow each other, both before the repair.  The digest is of ``role:text`` lines.
    """
    return _by_key(turns, _audited, _AUDITS)
