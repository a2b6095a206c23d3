"""Results do not depend on how the input is partitioned or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from compare import canonical_rows, spark_rows
from sluice.operators.delivery import classify_deliveries, final_status
from sluice.operators.intake import check_requests
from sluice.operators.localization import latest_language
from sluice.operators.normalize import normalize_quotes
from sluice.plans.field_checks import checked_events, error_episodes, open_errors
from sluice.plans.viewport import first_seen, threshold_flags
from sluice.sources.tables import read_table

JOBS = {
    "quote_requests": lambda df: check_requests(normalize_quotes(df)),
    "delivery_log": lambda df: final_status(classify_deliveries(df)),
    "language_choices": latest_language,
    "viewport_events": lambda df: first_seen(df).unionByName(first_seen(df.filter(F.col("value") > 0))),
    "field_checks": lambda df: open_errors(checked_events(df)),
}


def _same(a, b):
    cols = a.columns
    assert canonical_rows(spark_rows(a), cols) == canonical_rows(spark_rows(b), cols)


@pytest.mark.parametrize("table", sorted(JOBS))
def test_repartitioned_input_gives_same_result(spark, data_dir, table):
    df = read_table(spark, os.path.join(data_dir, "odd"), table)
    shuffled = df.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    _same(JOBS[table](df), JOBS[table](shuffled))


def test_scans_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    events = read_table(spark, root, "viewport_events").dropDuplicates(["seq"])
    a = threshold_flags(events)
    b = threshold_flags(events.repartition(5, "seq"), hot_rows=20)
    _same(a, b)
    checks = checked_events(read_table(spark, root, "field_checks"))
    _same(error_episodes(checks), error_episodes(checks.repartition(3), hot_rows=10))
