"""Field rules on random values against a plain-Python statement of the same rules."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.text import JS_WHITESPACE
from sluice.operators.rules import ADVISORY_RULES, BLOCKING_RULES, SERVICE_CODES, field_code

LOCAL_CHARS = set(string.ascii_letters + string.digits + ".!#$%&'*+/=?^_`{|}~-")
LABEL_CHARS = set(string.ascii_letters + string.digits + "-")
ALPHABET = "ab.@-+()0123456789 ñ\U0001F600" + JS_WHITESPACE


def units(s):
    return sum(2 if ord(c) > 0xFFFF else 1 for c in s)


def blocking_email_ok(s):
    if s.count("@") != 1:
        return False
    local, domain = s.split("@")
    if not local or not set(local) <= LOCAL_CHARS:
        return False
    labels = domain.split(".")
    return all(
        1 <= len(lab) <= 63 and set(lab) <= LABEL_CHARS and lab[0] != "-" and lab[-1] != "-" for lab in labels
    )


def advisory_email_ok(t):
    if t.count("@") != 1:
        return False
    x, y = t.split("@")
    if not x or any(c in JS_WHITESPACE for c in t):
        return False
    return any(c == "." for c in y[1:-1])


def expected(field, v):
    t = v.strip(JS_WHITESPACE)
    b = a = None
    if field == "name":
        b = "value_missing" if v == "" else "too_short" if units(v) < 2 else "too_long" if units(v) > 100 else None
        a = "required" if t == "" else None
    elif field == "email":
        b = "value_missing" if v == "" else None if blocking_email_ok(v) else "type_mismatch"
        a = "required" if t == "" else None if advisory_email_ok(t) else "bad_email"
    elif field == "phone":
        b = None if all(c in "0123456789+-" or c in JS_WHITESPACE for c in v) else "pattern_mismatch"
        body = t[1:] if t.startswith("+") else t
        ok = len(body) >= 10 and all(c in "0123456789()-" or c in JS_WHITESPACE for c in body)
        a = None if t == "" or ok else "bad_phone"
    elif field == "service":
        b = "value_missing" if v == "" else None if v in SERVICE_CODES else "not_in_domain"
        a = "required" if t == "" else None
    return b, a


values = st.text(alphabet=ALPHABET, max_size=30) | st.sampled_from(
    ["ana@example.com", "a@b.c", "a@b", " a@b.co ", "a@-b.co", "555-555-0100", "+1 (555) 555-0100", "nieve"]
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=40))
def test_rules_match_plain_statement(spark, batch):
    fields = ["name", "email", "phone", "service"]
    rows = [(i, v) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, "i int, v string")
    cols = []
    for f in fields:
        cols += [field_code(BLOCKING_RULES, f, F.col("v")).alias(f"b_{f}"), field_code(ADVISORY_RULES, f, F.col("v")).alias(f"a_{f}")]
    got = {r.i: r for r in df.select("i", *cols).collect()}
    for i, v in rows:
        for f in fields:
            assert (got[i][f"b_{f}"], got[i][f"a_{f}"]) == expected(f, v), (f, v)
