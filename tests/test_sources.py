import io
import json
import urllib.parse
import urllib.request

import pytest
from leadlake.sources.rest import FeedReader, UrlPartition


def test_a_full_response_fails_instead_of_losing_records(monkeypatch):
    body = json.dumps([{"n": i} for i in range(3)]).encode()
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: io.BytesIO(body))
    part = UrlPartition("http://feed.example/payments")
    assert len(list(FeedReader({"limit": "4"}).read(part))) == 3
    with pytest.raises(ValueError, match="as many as asked for"):
        list(FeedReader({"limit": "3"}).read(part))


def test_endpoints_that_are_complete_or_can_skip_records(monkeypatch):
    records = [{"n": i} for i in range(7)]

    def respond(url, timeout):
        query = {k: int(v[0]) for k, v in urllib.parse.parse_qs(urllib.parse.urlsplit(url).query).items()}
        start = query.get("offset", 0)
        return io.BytesIO(json.dumps(records[start:start + query["limit"]]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", respond)
    part = UrlPartition("http://feed.example/payments")
    assert len(list(FeedReader({"limit": "3", "complete": "true"}).read(part))) == 3
    for limit in ("3", "7", "9"):
        rows = list(FeedReader({"limit": limit, "skip_by": "offset"}).read(part))
        assert [(r[2], json.loads(r[3])["n"]) for r in rows] == [(i, i) for i in range(7)]
