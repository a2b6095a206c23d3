"""JSON helpers: reply classification, strict single values and payload text."""

import json

from sluice.functions.json import js_json_object
from sluice.operators.delivery import classify_replies

# (status, body, outcome): the reply rules of the quote page, on made-up replies.
RESPONSE_CASES = [
    (200, '{"result":"success"}', "success"),
    (299, '{"result":"success"}', "success"),
    (200, '{"result":"error","error":"quota"}', "server_error"),
    (200, '{"result":"Success"}', "server_error"),
    (200, '{"result":["success"]}', "server_error"),
    (200, "{}", "server_error"),
    (200, "[]", "server_error"),
    (200, '"success"', "server_error"),
    (200, "null", "connection_error"),
    (200, "<html>", "connection_error"),
    (204, "", "connection_error"),
    (500, '{"result":"success"}', "connection_error"),
    (None, None, "connection_error"),
    (200, '{"result":"success"} x', "connection_error"),
    (200, '{"result":"error","result":"success"}', "success"),
    (200, '{"result":"success",}', "connection_error"),
    (200, ' { "result" : "success" } ', "success"),
    (200, '{"result":"success "}', "server_error"),
    (200, "42", "server_error"),
    (200, '{"result":"succ', "connection_error"),
    (200, "[1,2] 3", "connection_error"),
    (200, '{"a":{"b":1}}]', "connection_error"),
    (200, '{"result":"success","row":17}', "success"),
    (404, "Not Found", "connection_error"),
    (200, '[{"a":1,"a":2}]', "server_error"),
    (200, "[1,]", "connection_error"),
    (200, "[] []", "connection_error"),
    (200, '[[1],{"b":[2]}]', "server_error"),
]


def test_response_cases(spark):
    df = spark.createDataFrame(
        [(i, None, s, b) for i, (s, b, _) in enumerate(RESPONSE_CASES)],
        "submission_id bigint, ts timestamp, status int, body string",
    )
    got = {r.submission_id: r for r in classify_replies(df).collect()}
    for i, (status, body, outcome) in enumerate(RESPONSE_CASES):
        assert got[i].outcome == outcome, (status, body)
    assert got[2].error == "quota"
    assert got[3].error is None


def test_error_member_is_taken_only_when_a_string(spark):
    df = spark.createDataFrame(
        [(1, None, 200, '{"result":"error","error":"  padded  "}'), (2, None, 200, '{"error":5}'),
         (3, None, 200, '{"error":"a","error":"b"}'), (4, None, 500, '{"error":"x"}')],
        "submission_id bigint, ts timestamp, status int, body string",
    )
    got = {r.submission_id: r.error for r in classify_replies(df).collect()}
    assert got == {1: "  padded  ", 2: None, 3: "b", 4: None}


def test_payload_text_matches_json_stringify(spark):
    # Made-up values with every kind of character the escaping rules distinguish.
    values = [
        ("Ana", "a@b.co", "", "nieve", ""),
        ('quote " back \\ slash', "x", "\t\n\r\x08\x0c", "pisos", "\x00\x01\x0b\x1f\x7f"),
        ("ñ \U0001F600   /", "\\u000B", "\\\\u000B", "\\\x0b", "line\nnext"),
    ]
    df = spark.createDataFrame(values, "name string, email string, phone string, service string, message string")
    fields = ["name", "email", "phone", "service", "message"]
    got = [r.payload for r in df.select(js_json_object(fields).alias("payload")).collect()]
    for row, text in zip(values, got):
        expected = json.dumps(dict(zip(fields, row)), ensure_ascii=False, separators=(",", ":"))
        assert text == expected
        assert list(json.loads(text).values()) == list(row)


def test_export_then_read_round_trip(spark, scratch):
    from sluice.operators.rules import FORM_FIELDS
    from sluice.sources.tables import read_submissions

    # Made-up rows, including characters that need escaping.
    rows = [("Ana", "a@b.co", "", "nieve", 'line\n"two"'), ("ñ", "x@y.z", "+1", "pisos", "\x01")]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FORM_FIELDS))
    df.select(js_json_object(list(FORM_FIELDS)).alias("value")).write.text(f"{scratch}/payloads")
    with open(f"{scratch}/payloads/bad.json", "w") as fh:
        fh.write('{"name": "truncated\n')
    back = read_submissions(spark, f"{scratch}/payloads", "json")
    good = sorted(tuple(r[f] for f in FORM_FIELDS) for r in back.filter("_corrupt_record IS NULL").collect())
    assert good == sorted(rows)
    assert len(back.filter("_corrupt_record IS NOT NULL").select("name", "_corrupt_record").collect()) == 1


def test_replies_that_only_a_lenient_parser_reads(spark):
    # Made-up reply bodies: single quotes, NaN and keys repeated inside a member.
    bodies = {
        "{'result':'success'}": "connection_error", '{"result":"success","x":NaN}': "connection_error",
        "[NaN]": "connection_error", "['a']": "connection_error",
        '{"result":"success","error":{"a":1,"a":1}}': "success", '{"result":{"a":1,"a":2}}': "server_error",
        '{"result":["success"]}': "server_error", '{"result":"no","error":"full"}': "server_error",
    }
    from sluice.operators.delivery import classify_deliveries

    log = spark.createDataFrame([(i, None, 200, b) for i, b in enumerate(bodies)],
                                "submission_id bigint, ts timestamp, status int, body string")
    got = {r.body: (r.outcome, r.error) for r in classify_deliveries(log).collect()}
    assert {b: o for b, (o, _) in got.items()} == bodies
    assert got['{"result":"no","error":"full"}'][1] == "full"
