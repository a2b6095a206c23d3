"""Parsing JSON intake lines into the request schema (the lines are made up for the test)."""

import datetime as dt

from sluice.sources.intake_lines import parse_lines

LINES = [
    ('{"submission_id": 1, "ts": "2026-03-01T09:52:50.762997Z", "user_id": 5, "name": "Ana", "email": "a@b.co",'
     ' "phone": "", "service": "pisos", "message": "hola"}', True),
    ('{"submission_id": 2}', True),
    ('  {"submission_id": 3, "ts": null, "name": null, "extra": [1, {"x": 2}]}  ', True),
    ('{"submission_id": 4, "ts": "2026-03-01T09:52:50Z", "name": "\\u00f1and\\u00fa"}', True),
    ('{"submission_id": 5, "ts": "2026-03-01T09:52:50.1Z"}', True),
    ('{"submission_id": 6, "ts": "2026-03-01 09:52:50Z"}', False),
    ('{"submission_id": 7, "ts": "2026-03-01T09:52:50.1234567Z"}', False),
    ('{"submission_id": 8, "ts": "2026-13-01T09:52:50Z"}', False),
    ('{"submission_id": 9, "ts": 1772358770}', False),
    ('{"submission_id": "10"}', False),
    ('{"submission_id": 11, "user_id": "5"}', False),
    ('{"submission_id": 12, "phone": 5551234}', False),
    ('{"submission_id": 9223372036854775808}', False),
    ('{"submission_id": 14.0}', False),
    ('{"Submission_Id": 15}', False),
    ('{"submission_id": 16, "name": "a", "name": "b"}', False),
    ('[{"submission_id": 17}]', False),
    ('{"submission_id": 18', False),
    ('', False),
    ('submission_id=19;name=x', False),
    ('{"submission_id": 20} {"submission_id": 21}', False),
    ('{"submission_id": -22, "user_id": null, "service": "nieve"}', True),
    ('null', False),
]


def test_parse_lines(spark):
    df = spark.createDataFrame(
        [(i, None, line) for i, (line, _) in enumerate(LINES)], "line_id bigint, received_at timestamp, line string"
    )
    got = {r.line_id: r for r in parse_lines(df).collect()}
    for i, (line, valid) in enumerate(LINES):
        assert got[i].valid is valid, line
        if not valid:
            assert got[i].submission_id is None and got[i].name is None
    assert got[0].ts == dt.datetime(2026, 3, 1, 9, 52, 50, 762997)
    assert (got[0].user_id, got[0].name, got[0].message) == (5, "Ana", "hola")
    assert got[2].name is None and got[2].ts is None and got[2].submission_id == 3
    assert got[3].name == "\xf1and\xfa"
    assert got[4].ts == dt.datetime(2026, 3, 1, 9, 52, 50, 100000)
    assert got[21].submission_id == -22
