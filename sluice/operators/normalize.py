"""Cleaning of raw form values, as the browser's controls clean them before any rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import blank_if_null, normalize_newlines, remove_line_breaks

# What each control does to its value: single-line inputs drop CR and LF, the e-mail
# input also strips leading and trailing tab, form feed and space, and the textarea
# turns CR LF and CR into LF.  The select's value is taken as it is.
CLEANERS = {
    "name": remove_line_breaks,
    "email": lambda c: F.btrim(remove_line_breaks(c), F.lit("\t\x0c ")),
    "phone": remove_line_breaks,
    "service": lambda c: c,
    "message": normalize_newlines,
}


def clean_value(field: str, c: Column) -> Column:
    return CLEANERS[field](blank_if_null(c))


def clean_fields(df: DataFrame) -> DataFrame:
    """Clean the five form fields row by row; no shuffle, safe on a stream."""
    return df.withColumns({f: clean_value(f, F.col(f)) for f in CLEANERS})


def normalize_quotes(requests: DataFrame) -> DataFrame:
    """One cleaned row per distinct ``submission_id``.

    Rows that share a ``submission_id`` are exact copies, so keeping any one of them
    is exact; the de-duplication is a single hash aggregate with map-side combine.
    """
    return clean_fields(requests.dropDuplicates(["submission_id"])).select(
        "submission_id", "ts", "user_id", *CLEANERS
    )
