"""Personal data in texts: fixed formats, and more of it learned from its context.

Fixed formats (e-mail and IP addresses, card and phone numbers) are found everywhere and
serve as seeds.  The word before a seed is a lexical pattern of its kind.  Patterns and
the values seen after them form a graph that is scored in rounds: a pattern is as good as
the values it introduces, a value as good as its best pattern.  Good patterns then mark
looser forms of the same kind that the fixed formats miss, such as ``root@intranet`` or a
phone number without country code.  Everything runs in Spark's own functions.

Defined cases: a null or empty text has no spans; texts of any length are searched to
their end in linear time; repeated rows get equal results; without seeds nothing is
learned; an empty table gives an empty result; only the key column is carried along.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import text_of
from sluice.session import stored

# Kinds in the order in which spans with one start are listed, each with the format to
# search for and the condition a match ``m`` must meet.  Possessive quantifiers and the
# look-behinds keep the search linear and do not change what is matched.
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_DIGITS = "length(regexp_replace(m, '[^0-9]', ''))"
FORMATS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rf"m rlike r'^{_OCTET}(?:\.{_OCTET}){{3}}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){13,}+", f"{_DIGITS} <= 19 and luhn_check(regexp_replace(m, '[^0-9]', ''))"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} between 10 and 15"),
}
# Looser forms, accepted only after a good pattern.
LOOSE = {
    "email": r"(?<![^\s<(])[^\s@<>(),;]++@[^\s@<>(),;]++",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){3,7}+",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{2,6}){2,4}+",
    "phone": r"(?<![0-9+])\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}+",
}
# A quick test that most texts fail, so the search itself runs on few.
NEEDED = {"email": "contains({}, '@')", "ip": r"{} rlike r'[0-9A-Fa-f][.:][0-9A-Fa-f:]'",
          "card": r"{} rlike r'[0-9](?:[\x20-]?[0-9]){{7}}'", "phone": r"contains({0}, '+') or {0} rlike r'[0-9][)\x20.-]{{0,3}}[0-9]'"}
KINDS = list(FORMATS)
_SPAN = "struct<start: bigint, rank: int, kind: string, end: bigint, value: string>"


@dataclass(frozen=True)
class Learning:
    rounds: int = 3
    min_score: float = 0.7
    min_seeds: int = 3  # different seeds a pattern must introduce
    context_chars: int = 40  # how far before a span its word is looked for


def _matches(text: str, kind: str, pattern: str, condition: str = "true") -> Column:
    """Spans of a pattern's matches: what lies between them gives their places."""
    found, rest = f"regexp_extract_all({text}, r'{pattern}', 0)", f"split({text}, r'{pattern}', -1)"
    return F.expr(f"""if(not ({NEEDED[kind].format(text)}), cast(array() as array<{_SPAN}>), filter(aggregate(
        zip_with({found}, slice({rest}, 1, size({found})), (m, gap) -> struct(m, length(gap) as gap)),
        struct(0L as at, cast(array() as array<{_SPAN}>) as spans),
        (a, x) -> struct(a.at + x.gap + length(x.m) as at, concat(a.spans, array(struct(
            a.at + x.gap as start, {KINDS.index(kind)} as rank, '{kind}' as kind,
            a.at + x.gap + length(x.m) as end, x.m as value))) as spans),
        a -> a.spans), s -> exists(array(s.value), m -> {condition})))""")


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the kinds."""
    return F.expr(f"array_join(transform(array_sort({spans}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def _with_context(spans: str, seed: bool, how: Learning) -> Column:
    word = r"([\\p{L}]++)[^\\p{L}\\p{N}]*+$"
    return F.expr(f"""transform({spans}, s -> struct(s.start, s.rank, s.kind, s.end, {str(seed).lower()} as seed,
        xxhash64(lower(s.value)) as value, lower(regexp_extract(
            substring(content, greatest(1, cast(s.start as int) + 1 - {how.context_chars}),
                      least(cast(s.start as int), {how.context_chars})), '{word}', 1)) as context))""")


def good_patterns(seen: DataFrame, how: Learning = Learning()) -> DataFrame:
    """``(kind, context)`` of the patterns that mostly introduce personal data.

    ``seen`` has a row for every span with its kind, context, value and ``seed``.
    """
    edges = stored(seen.where("context != ''").groupBy("kind", "context", "value").agg(F.max("seed").alias("seed")),
                   "pattern-graph").withColumns({"word": F.length("context"), "half": F.col("value") % 2})
    # ``word`` and ``half`` are no grouping columns, so both tables are shuffled for each join
    # and the values of a very frequent context can be split over tasks.
    values = edges.groupBy("kind", "value").agg(F.max(F.col("seed").cast("double")).alias("belief"), F.max("half").alias("half"))
    for _ in range(how.rounds):
        patterns = edges.join(values, ["kind", "value", "half"]).groupBy("kind", "context").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count_if("seed").alias("seeds"), F.max("word").alias("word"))
        values = edges.join(patterns, ["kind", "context", "word"]).groupBy("kind", "value").agg(
            F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score"))).alias("belief"), F.max("half").alias("half"))
    return patterns.where((F.col("score") >= how.min_score) & (F.col("seeds") >= how.min_seeds)).select("kind", "context")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", how: Learning = Learning()) -> DataFrame:
    """Per row: the key, counts of each fixed format, ``base`` and ``spans`` as text lists.

    ``spans`` holds the base spans and those learned from context that overlap none.
    """
    found = docs.select(F.col(key).alias("id"), text_of(text).alias("content"))
    for kind, (pattern, condition) in FORMATS.items():
        found = found.withColumn(kind, _matches("content", kind, pattern, condition))
    found = found.withColumn("base", F.concat(*KINDS))
    for kind, pattern in LOOSE.items():
        found = found.withColumn(f"loose_{kind}", _matches("content", kind, pattern))
    free = "filter(concat({}), s -> not exists(base, b -> b.start < s.end and s.start < b.end))".format(
        ", ".join(f"loose_{k}" for k in KINDS))
    found = found.withColumn("loose", F.expr(free))
    found = stored(found.select(
        "id", F.xxhash64("content").alias("content"), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        _listed("base").alias("listed"), _with_context("base", True, how).alias("base"),
        _with_context("loose", False, how).alias("loose")), "personal-data")
    seen = found.select(F.explode(F.concat("base", "loose")).alias("s")).select("s.*")
    patterns = stored(good_patterns(seen, how), "patterns")
    learned = (
        found.select("id", "content", F.explode("loose").alias("s")).select("id", "content", "s.*").distinct()
        .join(patterns, ["kind", "context"]).groupBy("id", "content")
        .agg(F.collect_list(F.struct("start", "rank", "kind", "end")).alias("learned"))
    )
    both = found.join(learned, ["id", "content"], "left")
    base = "transform(base, s -> struct(s.start, s.rank, s.kind, s.end))"
    return both.select(
        F.col("id").alias(key), *[f"n_{k}" for k in KINDS], F.col("listed").alias("base"),
        F.when(F.col("learned").isNull(), F.col("listed")).otherwise(_listed(f"concat({base}, learned)")).alias("spans"))
