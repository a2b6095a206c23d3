"""Jobs over large tables read and shuffle each of them once for all they need of it."""

import pytest

from sluice.plans import delivery, visits


@pytest.mark.parametrize("job, tables", [
    (visits.page_flow, ["viewport_events", "language_choices", "quote_requests"]),
    (delivery.delivery_orphans, ["quote_requests", "delivery_log", "delivery_log"]),
])
def test_each_table_is_read_once(spark, data_dir, job, tables):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(tables)
