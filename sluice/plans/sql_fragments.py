"""Shared pieces of the jobs' reference SQL, written for DuckDB.

The reference statements restate each job's rules in plain SQL over the raw tables,
so tests can compare a job with an independent formulation.  They reuse the same
whitespace set and service codes as the Spark rules; the regular expressions are
RE2 forms of the same patterns (RE2 is linear, so it needs no possessive
quantifiers).
"""

from __future__ import annotations

from sluice.functions.patterns import EMAIL_LABEL
from sluice.functions.text import JS_WHITESPACE, JS_WHITESPACE_CLASS
from sluice.operators.rules import FORM_FIELDS, SERVICE_CODES

WS_CHARS = "(" + " || ".join(f"chr({ord(c)})" for c in JS_WHITESPACE) + ")"
WS = JS_WHITESPACE_CLASS

RE2_BLOCKING_EMAIL = r"[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@" + EMAIL_LABEL + r"(?:\." + EMAIL_LABEL + r")*"
RE2_BLOCKING_PHONE = r"[0-9+\-" + WS + r"]*"
RE2_ADVISORY_EMAIL = r"[^" + WS + r"@]+@[^" + WS + r"@]+\.[^" + WS + r"@]+"
RE2_ADVISORY_PHONE = r"\+?[0-9" + WS + r"()\-]{10,}"


def u16(x: str) -> str:
    """Length in UTF-16 code units: code points plus one per character beyond U+FFFF."""
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def jtrim(x: str) -> str:
    return f"trim({x}, {WS_CHARS})"


def day(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({x}) / 86400000000) AS INTEGER))"


def month(x: str) -> str:
    return f"CAST(date_trunc('month', {day(x)}) AS DATE)"


def seconds(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1000000.0)"


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(f"{n} AS (\n{body}\n)" for n, body in ctes) + "\n" + final


SERVICES = ", ".join(f"'{s}'" for s in SERVICE_CODES)

def normalized_from(source: str) -> str:
    """The cleaning of the form controls over ``source``, which has the request columns."""
    return f"""
SELECT submission_id, ts, user_id,
  replace(replace(coalesce(name, ''), chr(13), ''), chr(10), '') AS name,
  trim(replace(replace(coalesce(email, ''), chr(13), ''), chr(10), ''), chr(9) || chr(12) || ' ') AS email,
  replace(replace(coalesce(phone, ''), chr(13), ''), chr(10), '') AS phone,
  coalesce(service, '') AS service,
  replace(replace(coalesce(message, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS message
FROM {source}
"""


NORMALIZED = normalized_from("(SELECT DISTINCT * FROM quote_requests)")


def blocking_code(field: str, v: str | None = None) -> str:
    v = v or field
    return {
        "name": f"CASE WHEN {v} = '' THEN 'value_missing' WHEN {u16(v)} < 2 THEN 'too_short' "
                f"WHEN {u16(v)} > 100 THEN 'too_long' END",
        "email": f"CASE WHEN {v} = '' THEN 'value_missing' "
                 f"WHEN NOT regexp_full_match({v}, '{RE2_BLOCKING_EMAIL}') THEN 'type_mismatch' END",
        "phone": f"CASE WHEN NOT regexp_full_match({v}, '{RE2_BLOCKING_PHONE}') THEN 'pattern_mismatch' END",
        "service": f"CASE WHEN {v} = '' THEN 'value_missing' WHEN {v} NOT IN ({SERVICES}) THEN 'not_in_domain' END",
        "message": f"CASE WHEN {u16(v)} > 500 THEN 'too_long' END",
    }[field]


def advisory_code(field: str, v: str | None = None) -> str:
    t = jtrim(v or field)
    return {
        "name": f"CASE WHEN {t} = '' THEN 'required' END",
        "email": f"CASE WHEN {t} = '' THEN 'required' "
                 f"WHEN NOT regexp_full_match({t}, '{RE2_ADVISORY_EMAIL}') THEN 'bad_email' END",
        "phone": f"CASE WHEN {t} <> '' AND NOT regexp_full_match({t}, '{RE2_ADVISORY_PHONE}') THEN 'bad_phone' END",
        "service": f"CASE WHEN {t} = '' THEN 'required' END",
        "message": "CAST(NULL AS VARCHAR)",
    }[field]


CODES = "SELECT *,\n  " + ",\n  ".join(
    [f"{blocking_code(f)} AS b_{f}" for f in FORM_FIELDS] + [f"{advisory_code(f)} AS a_{f}" for f in FORM_FIELDS]
) + "\nFROM normalized"

REASONS = "list_filter([" + ", ".join(
    f"{{'field': '{f}', 'code': b_{f}}}" for f in FORM_FIELDS
) + "], lambda x: x.code IS NOT NULL)"

CHECKED = f"""
SELECT submission_id, ts, user_id, name, email, phone, service, message,
  len(reasons) = 0 AS accepted, reasons
FROM (SELECT *, {REASONS} AS reasons FROM codes)
"""

PER_FIELD = "\nUNION ALL\n".join(
    f"SELECT submission_id, ts, '{f}' AS field, b_{f} AS blocking_code, a_{f} AS advisory_code FROM codes"
    for f in FORM_FIELDS
)

INTAKE_CTES = [("normalized", NORMALIZED), ("codes", CODES), ("checked", CHECKED)]

# Contacts: every request is tied to the least one of its sender and of its e-mail, and
# the ids of requests that are least in both are handed along these ties.
_CONTACT_KEY = f"CASE WHEN regexp_full_match({jtrim('email')}, '{RE2_ADVISORY_EMAIL}') THEN lower({jtrim('email')}) END"

CONTACT_CTES = [
    ("ties", f"""
SELECT submission_id AS a, min(submission_id) OVER (PARTITION BY user_id) AS b FROM normalized WHERE user_id IS NOT NULL
UNION SELECT submission_id, min(submission_id) OVER (PARTITION BY k)
FROM (SELECT submission_id, {_CONTACT_KEY} AS k FROM normalized) WHERE k IS NOT NULL
UNION SELECT submission_id, submission_id FROM normalized
"""),
    ("both_ways", "SELECT a, b FROM ties UNION SELECT b, a FROM ties"),
    ("handed", """
SELECT a AS node, a AS label FROM ties GROUP BY a HAVING min(b) = a
UNION SELECT t.b, h.label FROM handed h JOIN both_ways t ON t.a = h.node
"""),
    ("contacts", "SELECT node AS submission_id, min(label) AS contact_id FROM handed GROUP BY node"),
]

CLASSIFIED = """
SELECT submission_id, ts, status, body, outcome,
  CASE WHEN outcome = 'server_error' AND json_type(body) = 'OBJECT' AND json_type(body, '$.error') = 'VARCHAR'
       THEN json_extract_string(body, '$.error') END AS error
FROM (
  SELECT *,
    CASE WHEN status IS NULL OR status < 200 OR status > 299 THEN 'connection_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'connection_error'
         WHEN json_type(body) = 'NULL' THEN 'connection_error'
         WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'VARCHAR'
              AND json_extract_string(body, '$.result') = 'success' THEN 'success'
         ELSE 'server_error' END AS outcome
  FROM (SELECT DISTINCT submission_id, ts, status, body FROM delivery_log)
)
"""

ATTEMPT_STATS = """
SELECT submission_id,
  count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts,
  min(ts) FILTER (WHERE outcome = 'success') AS first_success_ts,
  CASE WHEN count(*) FILTER (WHERE outcome = 'success') > 0 THEN 'success'
       ELSE arg_max(outcome, (ts, CASE outcome WHEN 'server_error' THEN 2 ELSE 1 END)) END AS state
FROM classified GROUP BY submission_id
"""

CATALOG = """
SELECT locale, key, json_extract_string(v, '$') AS text FROM top WHERE json_type(v) = 'VARCHAR'
UNION ALL
SELECT locale, key || '.' || k2 AS key, json_extract_string(v, '$."' || k2 || '"') AS text
FROM top, unnest(json_keys(v)) AS t2(k2)
WHERE json_type(v) = 'OBJECT' AND json_type(v, '$."' || k2 || '"') = 'VARCHAR'
"""

CATALOG_TOP = """
SELECT locale, k AS key, json_extract(CAST(bundle AS JSON), '$."' || k || '"') AS v
FROM locale_bundles, unnest(json_keys(CAST(bundle AS JSON))) AS t(k)
"""

LATEST = """
SELECT user_id, lang, ts, seq FROM (
  SELECT user_id, coalesce(lang, '') AS lang, ts, seq,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM language_choices)
) WHERE rn = 1
"""

RESOLVED = """
SELECT v.user_id,
  CASE WHEN NOT v.has_selector THEN 'en' ELSE coalesce(nullif(l.lang, ''), 'es') END AS locale
FROM visitors v LEFT JOIN latest l USING (user_id)
"""

RESOLVED_FLAGGED = """
SELECT user_id, locale, locale IN (SELECT DISTINCT locale FROM catalog) AS supported FROM resolved_raw
"""

LOCALE_CTES = [
    ("top", CATALOG_TOP), ("catalog", CATALOG), ("latest", LATEST),
    ("resolved_raw", RESOLVED), ("resolved", RESOLVED_FLAGGED),
]

FIRST_SEEN = """
SELECT user_id, item, min(ts) AS first_ts, arg_min(seq, (ts, seq)) AS first_seq
FROM viewport_events WHERE visible GROUP BY user_id, item
"""

FLAGS = """
SELECT seq, user_id, ts, value, previous, value > 100 AS above, value > previous AND value > 200 AS rising
FROM (
  SELECT seq, user_id, ts, value,
    coalesce(lag(value) OVER (PARTITION BY user_id ORDER BY ts, seq), 0) AS previous
  FROM (SELECT DISTINCT * FROM viewport_events)
)
"""


def advisory_code_of_row() -> str:
    """The advisory code of a field event's value for the event's own field."""
    value = "coalesce(value, '')"
    return "CASE field " + " ".join(f"WHEN '{f}' THEN {advisory_code(f, value)}" for f in FORM_FIELDS) + " END"


FIELD_EVENTS = f"""
SELECT *, code IS NOT NULL AS invalid FROM (
  SELECT seq, ts, record_id, field, kind, value, {advisory_code_of_row()} AS code
  FROM (SELECT DISTINCT * FROM field_checks) WHERE kind IN ('blur', 'input')
)
"""

# A sequential replay of the page's rule, written with a window: the state after an
# event is "in error" when the latest blur-or-valid event so far is an invalid blur.
REPLAYED = """
SELECT *,
  coalesce(last_value(CASE WHEN kind = 'blur' OR NOT invalid THEN kind = 'blur' AND invalid END IGNORE NULLS)
    OVER (PARTITION BY record_id, field ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false)
    AS err_after,
  coalesce(last_value(CASE WHEN kind = 'blur' OR NOT invalid THEN kind = 'blur' AND invalid END IGNORE NULLS)
    OVER (PARTITION BY record_id, field ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
    AS was_error
FROM field_events
"""

OPEN_ERRORS = """
SELECT record_id, field, code, ts AS last_ts, seq AS last_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id, field ORDER BY ts DESC, seq DESC) AS rn FROM replayed
) WHERE rn = 1 AND err_after
"""

FIELD_CTES = [("field_events", FIELD_EVENTS), ("replayed", REPLAYED), ("open_errors", OPEN_ERRORS)]


def hour(x: str) -> str:
    return f"to_timestamp(floor(epoch_us({x}) / 3600000000) * 3600)"


_ISO_UTC = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"


def _json_is(path: str, *types: str) -> str:
    allowed = ", ".join(f"'{t}'" for t in types)
    return f"(json_type(line, '{path}') IS NULL OR json_type(line, '{path}') IN ('NULL', {allowed}))"


def _json_int64(path: str) -> str:
    """A JSON integer that fits a signed 64-bit integer (DuckDB types positive ones UBIGINT)."""
    return (f"(json_type(line, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"AND try_cast(json_extract(line, '{path}') AS BIGINT) IS NOT NULL)")


PARSED_LINES = f"""
SELECT line_id, received_at, valid,
  CASE WHEN valid THEN CAST(json_extract(line, '$.submission_id') AS BIGINT) END AS submission_id,
  CASE WHEN valid THEN CAST(json_extract_string(line, '$.ts') AS TIMESTAMPTZ) END AS ts,
  CASE WHEN valid THEN CAST(json_extract(line, '$.user_id') AS BIGINT) END AS user_id,
  {", ".join(f"CASE WHEN valid THEN json_extract_string(line, '$.{f}') END AS {f}" for f in FORM_FIELDS)}
FROM (
  SELECT *, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT'
    AND {_json_int64('$.submission_id')}
    AND (json_type(line, '$.ts') IS NULL OR json_type(line, '$.ts') = 'NULL'
         OR (json_type(line, '$.ts') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(line, '$.ts'), '{_ISO_UTC}')
             AND try_cast(json_extract_string(line, '$.ts') AS TIMESTAMPTZ) IS NOT NULL))
    AND (json_type(line, '$.user_id') IS NULL OR json_type(line, '$.user_id') = 'NULL'
         OR {_json_int64('$.user_id')})
    AND {" AND ".join(_json_is(f"$.{f}", "VARCHAR") for f in FORM_FIELDS)} ELSE false END, false) AS valid
  FROM intake_lines
)
"""
