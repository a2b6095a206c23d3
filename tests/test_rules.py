"""Field cleaning and both rule sets on hand-built values (all values are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.intake import check_requests, check_requests_strict
from sluice.operators.normalize import clean_fields, normalize_quotes
from sluice.operators.rules import ADVISORY_RULES, BLOCKING_RULES, field_code

# (field, raw value, advisory code, blocking code); None means the value passes.
FIELD_CASES = [
    ("name", "Ana", None, None),
    ("name", "", "required", "value_missing"),
    ("name", None, "required", "value_missing"),
    ("name", "  ", "required", None),
    ("name", "\xa0\t", "required", None),
    ("name", "A", None, "too_short"),
    ("name", "\U0001F600", None, None),
    ("name", "n" * 100, None, None),
    ("name", "n" * 101, None, "too_long"),
    ("name", "\U0001F600" * 51, None, "too_long"),
    ("name", "\U0001F600" * 50, None, None),
    ("email", "ana@example.com", None, None),
    ("email", " ana@example.com ", None, None),
    ("email", "  ", "required", "value_missing"),
    ("email", "ana@host", "bad_email", None),
    ("email", "\xf1@example.com", None, "type_mismatch"),
    ("email", "a@example..com", None, "type_mismatch"),
    ("email", "a@@example.com", "bad_email", "type_mismatch"),
    ("email", "a\xa0b@example.com", "bad_email", "type_mismatch"),
    ("email", "a@" + "b." * 20000 + "com", None, None),
    ("email", "a@-bad.com", None, "type_mismatch"),
    ("email", "a@" + "x" * 64 + ".com", None, "type_mismatch"),
    ("phone", "", None, None),
    ("phone", "555-555-0100", None, None),
    ("phone", "555555010", "bad_phone", None),
    ("phone", "+555555010", "bad_phone", None),
    ("phone", "+1 (555) 555-0100", None, "pattern_mismatch"),
    ("phone", "----------", None, None),
    ("phone", "555+5550100", "bad_phone", None),
    ("phone", "555.555.0100", "bad_phone", "pattern_mismatch"),
    ("phone", "555\xa0555\xa00100", None, None),
    ("phone", "555-555-0100\r\n", None, None),
    ("service", "nieve", None, None),
    ("service", "", "required", "value_missing"),
    ("service", "jardin", None, "not_in_domain"),
    ("service", "Pisos", None, "not_in_domain"),
    ("service", " nieve", None, "not_in_domain"),
    ("message", "m" * 500, None, None),
    ("message", "m" * 501, None, "too_long"),
    ("message", "m" * 499 + "\r\n", None, None),
    ("message", "m" * 499 + "\U0001F600", None, "too_long"),
]

COLS = ["name", "email", "phone", "service", "message"]


@pytest.fixture(scope="module")
def coded(spark):
    rows = []
    for i, (field, value, _, _) in enumerate(FIELD_CASES):
        row = {c: "ok" for c in COLS}
        row[field] = value
        rows.append((i, field, row["name"], row["email"], row["phone"], row["service"], row["message"]))
    df = spark.createDataFrame(rows, "i int, f string, " + ", ".join(f"{c} string" for c in COLS))
    cleaned = clean_fields(df)
    out = cleaned.select(
        "i",
        *[field_code(BLOCKING_RULES, c, F.col(c)).alias(f"b_{c}") for c in COLS],
        *[field_code(ADVISORY_RULES, c, F.col(c)).alias(f"a_{c}") for c in COLS],
    )
    return {r["i"]: r.asDict() for r in out.collect()}


@pytest.mark.parametrize("i", range(len(FIELD_CASES)))
def test_field_case(coded, i):
    field, value, advisory, blocking = FIELD_CASES[i]
    row = coded[i]
    assert row[f"a_{field}"] == advisory, (field, value)
    assert row[f"b_{field}"] == blocking, (field, value)


def test_cleaning_is_idempotent_and_exact(spark):
    df = spark.createDataFrame(
        [(1, None, 7, None, " a@b.co\r\n\t", "1\r2\n3", None, "a\r\nb\rc\n")],
        "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
        "service string, message string",
    )
    once = normalize_quotes(df)
    twice = normalize_quotes(once)
    a, b = once.first(), twice.first()
    assert a == b
    assert (a.name, a.email, a.phone, a.service, a.message) == ("", "a@b.co", "123", "", "a\nb\nc\n")


def test_split_partitions_the_input(spark):
    rows = [
        (1, "Ana", "ana@example.com", "", "nieve", ""),
        (2, "A", "ana@example.com", "", "nieve", ""),
        (3, "Ana", "ana@host", "123", "pisos", ""),
        (3, "Ana", "ana@host", "123", "pisos", ""),
        (4, "", "", "+1 (555)", "", "m" * 501),
    ]
    df = spark.createDataFrame(
        [(i, None, None, n, e, p, s, m) for i, n, e, p, s, m in rows],
        "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
        "service string, message string",
    )
    checked = {r.submission_id: r for r in check_requests(normalize_quotes(df)).collect()}
    assert sorted(checked) == [1, 2, 3, 4]
    assert [checked[i].accepted for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert checked[1].reasons == []
    assert [(r.field, r.code) for r in checked[4].reasons] == [
        ("name", "value_missing"), ("email", "value_missing"), ("phone", "pattern_mismatch"),
        ("service", "value_missing"), ("message", "too_long"),
    ]
    strict = {r.submission_id: r for r in check_requests_strict(normalize_quotes(df)).collect()}
    assert [strict[i].accepted for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert [(r.field, r.code, r.rule_set) for r in strict[3].reasons] == [
        ("email", "bad_email", "advisory"), ("phone", "bad_phone", "advisory"),
    ]
    assert [(r.field, r.rule_set) for r in strict[4].reasons][:3] == [
        ("name", "blocking"), ("name", "advisory"), ("email", "blocking"),
    ]
    assert all(strict[i].accepted <= checked[i].accepted for i in checked)


def test_split_tables_are_written_once_and_rerun_safely(spark, data_dir, scratch):
    import os

    from sluice.operators.intake import accepted_path, quarantine_path
    from sluice.plans.intake import quote_intake_batch

    root = os.path.join(data_dir, "odd")
    out = f"{scratch}/split"
    first = quote_intake_batch(spark, root, out=out).count()
    n_acc = spark.read.parquet(accepted_path(out)).count()
    n_q = spark.read.parquet(quarantine_path(out)).count()
    again = quote_intake_batch(spark, root, out=out)
    assert spark.read.parquet(accepted_path(out)).count() == n_acc
    assert spark.read.parquet(quarantine_path(out)).count() == n_q
    assert first == again.count() == n_acc + n_q
    assert again.select("submission_id").distinct().count() == n_acc + n_q
    assert spark.read.parquet(quarantine_path(out)).filter("size(reasons) = 0").count() == 0
