"""REST feed source: each endpoint fetched on an executor, one partition per URL.

Registered as the ``leadlake_feed`` data source. Options: ``urls`` (comma
separated), ``entity`` (name stamped on every record), ``limit`` (records
asked for, sent as the ``limit`` query parameter on http(s) URLs). A response
body is a JSON array of flat objects; each object becomes one row holding its
JSON text, so fields a schema does not know are kept for the parsing step. An
HTTP error fails the task (and so the read), as a failed request should.

There may be more records than were asked for. An endpoint that can skip records names the query parameter for it
in ``skip_by``, and is then read on until a response isn't full. Of others a full response fails the read,
unless ``complete`` says that the endpoint always sends as many as asked for and has no more to give.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Records asked for per request.
DEFAULT_LIMIT = 1000
TIMEOUT_S = 60


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


def _asking(url: str, limit: int, skip_by: str = "", skipped: int = 0) -> str:
    """``url`` with the number of records asked for, where it has none yet, and of those to skip."""
    parts = urllib.parse.urlsplit(url)
    if parts.scheme not in ("http", "https"):
        return url
    query = {"limit": str(limit)} | dict(urllib.parse.parse_qsl(parts.query))
    if skip_by:
        query[skip_by] = str(skipped)
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u.strip() for u in options.get("urls", "").split(",") if u.strip()]
        self.entity = options.get("entity", "")
        self.limit = int(options.get("limit", DEFAULT_LIMIT))
        self.skip_by = options.get("skip_by", "")
        self.complete = str(options.get("complete", "false")).lower() == "true"

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition):
        position, more = 0, True
        while more:
            url = _asking(partition.url, self.limit, self.skip_by, position)
            with urllib.request.urlopen(url, timeout=TIMEOUT_S) as resp:
                body = json.loads(resp.read().decode("utf-8"))
            if not isinstance(body, list):
                raise ValueError(f"{partition.url}: expected a JSON array")
            asked = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query).get("limit")
            full = bool(asked) and len(body) >= int(asked[0])
            more = full and bool(self.skip_by) and bool(body)
            if full and not more and not self.complete:
                raise ValueError(f"{partition.url}: {len(body)} records, as many as asked for; "
                                 "raise the limit, or say that the endpoint is complete")
            for rec in body:
                yield (self.entity, partition.url, position, json.dumps(rec, ensure_ascii=False))
                position += 1


class FeedSource(DataSource):
    @classmethod
    def name(cls):
        return "leadlake_feed"

    def schema(self):
        return "entity string, url string, position int, record string"

    def reader(self, schema):
        return FeedReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FeedSource)


def read_feed(spark, urls: list[str], entity: str, limit: int = DEFAULT_LIMIT, skip_by: str = "", complete: bool = False):
    """Fetch ``urls`` in parallel; one row per record with its JSON text.

    ``skip_by`` and ``complete`` say what a full response means; see the module.
    """
    register(spark)
    return (spark.read.format("leadlake_feed").option("urls", ",".join(urls)).option("entity", entity)
            .option("limit", limit).option("skip_by", skip_by).option("complete", complete).load())
