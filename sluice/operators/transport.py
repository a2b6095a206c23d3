"""Posting payloads to the quote receiver and logging each reply.

Delivery is the one step that must run row by row in Python: every payload is one
HTTP request.  It runs inside ``mapInArrow`` on the executors, one Arrow batch at a
time, and the number of partitions bounds how many requests are in flight.  The
log is written in a single action, so each payload of a run is posted once; a task
retried by Spark may post again, which is why the submission id travels with every
request as an idempotency key for the receiver.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

LOG_SCHEMA = "submission_id bigint, ts timestamp, status int, body string"

_ARROW_LOG = pa.schema([
    ("submission_id", pa.int64()),
    ("ts", pa.timestamp("us", tz="UTC")),
    ("status", pa.int32()),
    ("body", pa.string()),
])


class Transport(Protocol):
    def post(self, submission_id: int, payload: str) -> tuple[int | None, str | None]:
        """Send one payload; return ``(status, body)``, or ``(None, None)`` if nothing came back."""


class HttpTransport:
    """POST as ``application/json``; any reply is logged, a transport failure logs nulls."""

    def __init__(self, url: str, timeout: float = 10.0, headers: dict[str, str] | None = None):
        self.url = url
        self.timeout = timeout
        self.headers = dict(headers or {})

    def post(self, submission_id: int, payload: str) -> tuple[int | None, str | None]:
        headers = {"Content-Type": "application/json", "Idempotency-Key": str(submission_id), **self.headers}
        req = urllib.request.Request(self.url, data=payload.encode("utf-8"), headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError, ValueError):
            return None, None


def deliver(payloads: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Post each ``(submission_id, payload)`` once and return one log row per attempt.

    The result must be written in one action (``write_log``); evaluating it twice
    would post twice.
    """
    rows = payloads.select("submission_id", "payload")
    if partitions:
        rows = rows.repartition(partitions)

    def post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("submission_id").to_pylist()
            texts = batch.column("payload").to_pylist()
            out_ts, out_status, out_body = [], [], []
            for sid, text in zip(ids, texts):
                try:
                    status, body = transport.post(sid, text)
                except Exception:
                    status, body = None, None
                out_ts.append(_dt.datetime.now(_dt.timezone.utc))
                out_status.append(status)
                out_body.append(body)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(out_ts, pa.timestamp("us", tz="UTC")),
                 pa.array(out_status, pa.int32()), pa.array(out_body, pa.string())],
                schema=_ARROW_LOG,
            )

    return rows.mapInArrow(post_batches, LOG_SCHEMA)


def write_log(attempts: DataFrame, log_path: str, run_id: str) -> str:
    """Append one run's attempts to the log as partition ``run_id=<run_id>``; return its folder."""
    folder = f"{log_path.rstrip('/')}/run_id={run_id}"
    attempts.write.mode("overwrite").parquet(folder)
    return folder
