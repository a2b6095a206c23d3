"""The shared work folder comes from the session's checkpoint setting."""

import pytest

from sluice.session import RECOMMENDED_CONF, SKEW_BYTES, TASK_BYTES, new_run_folder, work_root
from sluice.sources.tables import read_table


def test_work_root_uses_checkpoint_setting(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and configured.rstrip("/") == root


def test_run_folders_are_fresh_and_under_the_work_root(spark):
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b
    assert a.startswith(work_root(spark) + "/job/")


def test_recommended_settings_keep_the_web_page_off():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"


@pytest.mark.parametrize("setting, default", [(TASK_BYTES, "64MB"), (SKEW_BYTES, "256MB")])
def test_tables_are_shuffled_in_small_tasks_unless_the_session_chose_a_size(spark, data_dir, setting, default):
    before = spark.conf.get(setting)
    try:
        for given, used in ((default, RECOMMENDED_CONF[setting]), ("32MB", "32MB")):
            spark.conf.set(setting, given)
            read_table(spark, f"{data_dir}/sf0.001", "quote_requests")
            assert spark.conf.get(setting) == used
    finally:
        spark.conf.set(setting, before)
