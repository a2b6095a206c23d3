"""Tables stored as folders of part files give the same results as single files."""

import os

import pytest
from pyspark.errors import AnalysisException

from compare import canonical_rows, spark_rows
from sluice.plans import delivery, field_checks, intake, lines, locale, viewport
from sluice.session import new_run_folder
from sluice.streaming import jobs

TABLES = ("quote_requests", "delivery_log", "field_checks", "language_choices", "viewport_events", "intake_lines",
          "visitors", "locale_bundles")


@pytest.fixture(scope="module")
def folders(spark, data_dir):
    root, single = new_run_folder(spark, "folder-tables"), os.path.join(data_dir, "sf0.001")
    for t in TABLES:
        spark.read.parquet(f"{single}/{t}.parquet").repartition(3).write.parquet(f"{root}/{t}.parquet")
    return root, single


@pytest.mark.parametrize("stream, batch", [
    (jobs.latest_language_stream_job, locale.latest_language),
    (jobs.first_seen_stream_job, viewport.first_seen_items),
    (jobs.open_field_errors_stream_job, field_checks.open_field_errors),
    (jobs.pending_quotes_stream_job, delivery.pending_quotes),
    (jobs.threshold_flags_stream_job, viewport.scroll_threshold_flags),
])
def test_streams_equal_their_batch_result(spark, folders, stream, batch):
    want = batch(spark, folders[1])
    expected = canonical_rows(spark_rows(want), want.columns)
    assert expected
    for root in folders:
        assert canonical_rows(spark_rows(stream(spark, root)), want.columns) == expected


def test_file_intake_reads_both_layouts(spark, folders):
    a, b = (lines.intake_lines_to_requests(spark, root) for root in folders)
    rows = canonical_rows(spark_rows(a), a.columns)
    assert rows and rows == canonical_rows(spark_rows(b), a.columns)


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(AnalysisException):
        jobs.latest_language_stream_job(spark, new_run_folder(spark, "nothing"))


def test_an_empty_intake_gives_empty_tables(spark, folders):
    empty = intake.inputs.checked(spark, folders[0]).limit(0)
    assert intake.run_quote_intake(empty, new_run_folder(spark, "empty")).collect() == []


def test_exported_payloads_keep_their_ids(spark, folders):
    out = delivery.export_payloads(spark, folders[1], new_run_folder(spark, "payloads"))
    assert out.columns == ["submission_id", "payload"] and out.count() > 0


def test_count_reports_shuffle_no_texts(spark, folders):
    plan = intake.accepted_daily_by_service(spark, folders[0])._jdf.queryExecution().optimizedPlan().toString()
    assert "first(message" not in plan
