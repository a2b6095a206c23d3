"""Repaired conversations against a plain search over all edits.  All turns are made up."""

import hashlib
import random
from functools import lru_cache

import pytest

from sluice.llm.conversation_repair import align_block, audit_repairs, repair_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


def faults(rows):
    seen, found = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        found.append("b" if not end else "d" if (role, text) in seen else " " if end in ".!?" else "t")
        seen.add((role, text))
    return found


def cheapest(symbols):
    """(cost, initials) of the least edits, trying everything."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        if i < len(symbols):
            role, fault = symbols[i]
            cost, rest = best(i + 1, last, 0)
            options.append((cost + 2, "D" + rest))
            for new in follows[last] if fault not in "bd" else "":
                if new == role or new != "s":
                    cost, rest = best(i + 1, new, 0)
                    options.append((cost + 5 * (fault == "t") + (new != role), ("K" if new == role else "R") + rest))
        for new in follows[last].replace("s", "") if inserted < 3 else "":
            cost, rest = best(i, new, inserted + 1)
            options.append((cost + 5, "I" + rest))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def written(rows, initials):
    rows, lines, last = list(rows), [], ""
    for initial in initials:
        row = None if initial == "I" else rows.pop(0)
        if initial != "D":
            role = row[2] if initial == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{row[3] if row else ''}")
    return "\n".join(lines)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        roles = ["system"] * (rng.random() < 0.5) + ["user", "assistant"] * rng.choice([0, 1, 2, 3, 20])
        for turn, role in enumerate(roles):
            if rng.random() < 0.3:
                role = rng.choice(["system", "user", "assistant", "tool"])
            text = rng.choice([f"Made up {turn}.", f"made up {turn}", " \n", "Again!", "Well, É? \t"])
            rows += [(conv, turn if rng.random() < 0.95 else None, role, text)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("block", [3, 16])
def test_cheapest_edits(spark, conversations, block):
    shuffled = random.Random(block).sample(conversations, len(conversations))
    turns = repair_turns(spark.createDataFrame([(*r, "x") for r in shuffled], SCHEMA), block=block)
    got = {r.conv_id: r for r in audit_repairs(turns).collect()}
    assert set(got) == {r[0] for r in conversations}
    for conv, row in got.items():
        rows = sorted((r for r in conversations if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
        found = faults(rows)
        cost, initials = cheapest(tuple((r[2][0], f) for r, f in zip(rows, found)))
        assert (row.cost, row.audit) == (cost, initials)
        assert row.repaired_sha256 == hashlib.sha256(written(rows, initials).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(found.count, "bdt"))
        assert row.illegal == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        known = {r[1] for r in rows} - {None}
        assert row.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (2, 5, "user", "Hi."), (2, 9, "assistant", "Yes."), (None, 0, "user", "A"), (3, 0, "system", "S.")]
    turns = repair_turns(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = {r.conv_id: (r.gaps, r.blank, r.truncated, r.cost, r.audit) for r in audit_repairs(turns).collect()}
    assert got == {1: (0, 1, 0, 2, "D"), 2: (3, 0, 0, 0, "KK"), None: (0, 0, 1, 2, "D"), 3: (0, 0, 0, 2, "D")}
    kept = [(r.place, r.was, r.edit, r.role, r.text) for r in turns.where("conv_id = 2").collect()]
    assert kept == [(0, "user", "keep", "user", "Hi."), (1, "assistant", "keep", "assistant", "Yes.")]
    assert audit_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_block_keeps_the_best_edits_for_every_last_role():
    assert align_block("u a ", "") == {"": (4, "DD"), "u": (2, "KD"), "a": (0, "KK")}
