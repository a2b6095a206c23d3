"""The HTTP transport's mapping of replies, with ``urlopen`` replaced (no network is used)."""

import io
import json
import urllib.error
import urllib.request

from sluice.operators.transport import HttpTransport


class _Reply:
    def __init__(self, status, body):
        self.status = status
        self._body = body

    def read(self):
        return self._body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_reply_mapping(monkeypatch):
    seen = {}

    def fake_urlopen(req, timeout):
        seen["headers"] = dict(req.header_items())
        seen["data"] = req.data
        payload = json.loads(req.data)
        if payload["name"] == "ok":
            return _Reply(200, b'{"result":"success"}')
        if payload["name"] == "rejected":
            raise urllib.error.HTTPError(req.full_url, 500, "boom", {}, io.BytesIO(b"<html>"))
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    t = HttpTransport("http://receiver.invalid/intake")
    assert t.post(7, '{"name":"ok"}') == (200, '{"result":"success"}')
    assert seen["headers"]["Content-type"] == "application/json"
    assert seen["headers"]["Idempotency-key"] == "7"
    assert seen["data"] == b'{"name":"ok"}'
    assert t.post(8, '{"name":"rejected"}') == (500, "<html>")
    assert t.post(9, '{"name":"lost"}') == (None, None)
