"""Declarative field rules and the violation columns they produce.

A rule set is plain data: for each field, an optional preparation of the value and
an ordered list of ``(code, failing predicate)`` checks where the first failing check
names the field's code.  The same spec works on any table with those columns, in
batch and in streaming, and compiles to one ``CASE WHEN`` per field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import patterns as P
from sluice.functions.text import fold_js_whitespace, js_trim, utf16_units

Check = tuple[str, Callable[[Column], Column]]

# Fields of the quote form, in form order; reasons are always listed in this order.
FORM_FIELDS = ("name", "email", "phone", "service", "message")

# The service codes the form's select offers, in declaration order.
SERVICE_CODES = ("oficinas", "pisos", "condominios", "residencial", "comercial", "nieve")

VIOLATION_TYPE = "array<struct<field:string,code:string>>"


@dataclass(frozen=True)
class FieldRule:
    field: str
    checks: Sequence[Check]


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: Sequence[FieldRule]
    prepare: Callable[[Column], Column] = field(default=lambda c: c)

    def fields(self) -> list[str]:
        return [r.field for r in self.rules]

    def rule(self, name: str) -> FieldRule | None:
        return next((r for r in self.rules if r.field == name), None)


def _empty(v: Column) -> Column:
    return v == F.lit("")


# The constraints the markup declares, enforced by the browser before submit:
# required, minlength/maxlength in UTF-16 units, type=email, the tel pattern and
# the select's options.  Values are checked as cleaned, without trimming.
BLOCKING_RULES = RuleSet(
    "blocking",
    (
        FieldRule("name", (
            ("value_missing", _empty),
            ("too_short", lambda v: utf16_units(v) < 2),
            ("too_long", lambda v: utf16_units(v) > 100),
        )),
        FieldRule("email", (
            ("value_missing", _empty),
            ("type_mismatch", lambda v: ~v.rlike(P.BLOCKING_EMAIL)),
        )),
        FieldRule("phone", (
            ("pattern_mismatch", lambda v: ~fold_js_whitespace(v).rlike(P.BLOCKING_PHONE_FOLDED)),
        )),
        FieldRule("service", (
            ("value_missing", _empty),
            ("not_in_domain", lambda v: ~v.isin(*SERVICE_CODES)),
        )),
        FieldRule("message", (
            ("too_long", lambda v: utf16_units(v) > 500),
        )),
    ),
)

# The page script's own checks: on the trimmed value, e-mail and phone shape, then
# required.  They only ever warn; a submission is never blocked by them.
ADVISORY_RULES = RuleSet(
    "advisory",
    (
        FieldRule("name", (("required", _empty),)),
        FieldRule("email", (
            ("required", _empty),
            ("bad_email", lambda v: ~fold_js_whitespace(v).rlike(P.ADVISORY_EMAIL_FOLDED)),
        )),
        FieldRule("phone", (
            ("bad_phone", lambda v: (v != F.lit("")) & ~fold_js_whitespace(v).rlike(P.ADVISORY_PHONE_FOLDED)),
        )),
        FieldRule("service", (("required", _empty),)),
        FieldRule("message", ()),
    ),
    prepare=js_trim,
)


def field_code(rules: RuleSet, name: str, value: Column) -> Column:
    """The first failing code of one field's value, or null when it passes."""
    rule = rules.rule(name)
    if rule is None or not rule.checks:
        return F.lit(None).cast("string")
    v = rules.prepare(value)
    expr = None
    for code, failing in rule.checks:
        expr = F.when(failing(v), F.lit(code)) if expr is None else expr.when(failing(v), F.lit(code))
    return expr


def checked_fields(rules: RuleSet, fields: Sequence[str] = FORM_FIELDS) -> list[str]:
    return [f for f in fields if rules.rule(f) is not None and rules.rule(f).checks]


def code_columns(df: DataFrame, rules: RuleSet, prefix: str, fields: Sequence[str] = FORM_FIELDS) -> DataFrame:
    """Add ``<prefix><field>``: each field's first failing code, computed once per row."""
    return df.withColumns({f"{prefix}{f}": field_code(rules, f, F.col(f)) for f in checked_fields(rules, fields)})


def violations_from(prefix: str, rules: RuleSet, fields: Sequence[str] = FORM_FIELDS) -> Column:
    """``array<struct<field, code>>`` built from code columns, in form order; empty when none fail."""
    items = [
        F.when(F.col(f"{prefix}{f}").isNotNull(), F.struct(F.lit(f).alias("field"), F.col(f"{prefix}{f}").alias("code")))
        for f in checked_fields(rules, fields)
    ]
    return F.array_compact(F.array(*items)).cast(VIOLATION_TYPE)


def with_violations(df: DataFrame, rules: RuleSet, out: str, fields: Sequence[str] = FORM_FIELDS) -> DataFrame:
    """Add ``out``, the failing ``(field, code)`` pairs; the codes are a projection of their own."""
    prefix = f"_{rules.name}_"
    coded = code_columns(df, rules, prefix, fields)
    return coded.withColumn(out, violations_from(prefix, rules, fields)).drop(
        *[f"{prefix}{f}" for f in checked_fields(rules, fields)]
    )


def violation_rows(df: DataFrame, rules: RuleSet, key: str = "submission_id") -> DataFrame:
    """One ``(key, field, code)`` row per failing field of each row."""
    return with_violations(df.select(key, *FORM_FIELDS), rules, "_v").select(key, F.inline("_v"))
