"""Open errors, transitions and episodes against a one-by-one replay of the page's rule."""

import datetime as dt
import random

import pytest

from sluice.plans.field_checks import checked_events, error_episodes, error_transitions, open_errors


def _log(seed=3, forms=6, events=500):
    # Made-up form events: one busy form, values that pass or fail the checks, equal
    # timestamps, repeated rows and a null value.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 4, 1)
    values = {
        "email": ["ana@example.com", "ana@host", "", "  "],
        "phone": ["555-555-0100", "123", "", "----------"],
        "name": ["Ana", "", " ", None],
    }
    rows = []
    for seq in range(1, events + 1):
        record = 1 if rnd.random() < 0.6 else rnd.randrange(2, forms + 1)
        field = rnd.choice(list(values))
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 3600))
        rows.append((seq, ts, record, field, rnd.choice(["blur", "input"]), rnd.choice(values[field])))
    rows += rows[:20]
    return rows


def _replay(rows, invalid_of):
    seen, state, trans, episodes, last = set(), {}, [], [], {}
    for seq, ts, record, field, kind, value in sorted(set(rows), key=lambda r: (r[1], r[0])):
        key = (record, field)
        bad = invalid_of(field, value)
        before = state.get(key, False)
        if kind == "blur":
            after = bad
        else:
            after = bad if before else False
        if not before and after:
            trans.append((field, "raised"))
            last[key] = (seq, ts)
        elif before and not after:
            trans.append((field, f"cleared_by_{kind}"))
            s_seq, s_ts = last.pop(key)
            episodes.append((record, field, s_seq, s_ts, ts))
        state[key] = after
        seen.add(key)
    return state, trans, episodes


@pytest.mark.parametrize("hot_rows", [5, 10_000_000])
def test_replay_laws(spark, hot_rows):
    rows = _log()
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, record_id bigint, field string, kind string, value string")
    events = checked_events(df)
    codes = {(r.field, r.value): r.invalid for r in events.select("field", "value", "invalid").distinct().collect()}
    state, trans, episodes = _replay(rows, lambda f, v: codes[(f, v)])

    open_now = {(r.record_id, r.field) for r in open_errors(events).collect()}
    assert open_now == {k for k, v in state.items() if v}

    counts = {r.field: r.asDict() for r in error_transitions(events, hot_rows=hot_rows).collect()}
    for field in {f for _, f in state}:
        for kind in ("raised", "cleared_by_input", "cleared_by_blur"):
            assert counts[field][kind] == sum(1 for f, k in trans if f == field and k == kind)

    got = sorted(
        (r.record_id, r.field, r.start_seq, r.start_ts, r.end_ts)
        for r in error_episodes(events, hot_rows=hot_rows).collect()
    )
    assert got == sorted(episodes)
