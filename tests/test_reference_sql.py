"""Every job with reference SQL equals that SQL run by DuckDB over the same tables.

The SQL of a job stands in its module under the job's name in capitals with ``_SQL``.
"""

import os

import pytest

from compare import diff, duckdb_over
from sluice.plans import (
    archive, contacts, delivery, field_checks, intake, lines, locale, recovery, retention, upserts, viewport, visits,
)
from sluice.streaming import jobs as streams

MODULES = (archive, contacts, delivery, field_checks, intake, lines, locale, recovery, retention, upserts,
           viewport, visits, streams)


def _job(module, name):
    """The job of a statement; streams run over a whole table under another name."""
    if name.startswith("STREAM_"):
        return getattr(module, f"{name[7:-4].lower()}_stream_job", None)
    return getattr(module, name[:-4].lower(), None)


JOBS = {name[:-4].lower(): (_job(module, name), sql) for module in MODULES for name, sql in vars(module).items()
        if name.endswith("_SQL") and not name.startswith("_") and getattr(_job(module, name), "__module__", None) == module.__name__}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = JOBS[name]
    ok, message = diff(job(spark, path), con, sql)
    assert ok, message
