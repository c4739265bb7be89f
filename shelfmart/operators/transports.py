"""Request transports for the lookup jobs.

A transport turns a frame of queries into the same frame with ``status``
(``ok``, ``timeout`` or ``error``), ``http_status`` and ``body``.  Recorded
transports answer by joining recorded replies, so a run can be replayed
exactly; the live transport calls a service from Python workers, paced per
task.  Lookup jobs write every round of replies before using them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.session import materialize


def _first_reply(replies: DataFrame, keys: list[str]) -> DataFrame:
    """One reply per request key; a reply logged twice is kept once."""
    return (replies.groupBy(*keys)
                   .agg(F.min_by(F.struct("status", "http_status", "body"), "reply_id").alias("_r"))
                   .select(*keys, "_r.status", "_r.http_status", "_r.body"))


def _answered(joined: DataFrame) -> DataFrame:
    """A request without a recorded reply is an error without a body."""
    return joined.withColumn("status", F.coalesce("status", F.lit("error")))


class RecordedTitleSearch:
    """Replays title-search replies: attempt ``k`` of title ``q`` answers with
    the recorded reply for ``(q, k)``."""

    def __init__(self, replies: DataFrame):
        self.replies = _first_reply(replies, ["query_title", "attempt"])

    def request(self, queries: DataFrame, query_col: str, attempt_col: str) -> DataFrame:
        r = self.replies.withColumnsRenamed({"query_title": "_q", "attempt": "_a"})
        joined = queries.join(r, (queries[query_col] == r["_q"]) & (queries[attempt_col] == r["_a"]),
                              "left").drop("_q", "_a")
        return _answered(joined)


class RecordedVolumeSearch:
    """Replays volume-search replies by the exact query text.  With ``keep`` the
    replies are prepared and written once, for use in several rounds."""

    def __init__(self, replies: DataFrame, keep: bool = False):
        first = _first_reply(replies, ["query"])
        self.replies = materialize(first, "volume-replies") if keep else first

    def request(self, queries: DataFrame, query_col: str, attempt_col: str | None = None) -> DataFrame:
        # A round asks for a small part of all replies.  Only that part is shuffled, and no body is broadcast.
        asked = queries.select(F.col(query_col).alias("query"))
        r = self.replies.join(asked, "query", "left_semi").withColumnRenamed("query", "_q").hint("merge")
        joined = queries.join(r, queries[query_col] == r["_q"], "left").drop("_q")
        return _answered(joined)


class LiveTransport:
    """Calls ``fetch(query) -> (status, http_status, body)`` from Python
    workers.  ``tasks`` caps the parallel callers and each task waits
    ``1 / requests_per_second`` between its requests, so the service sees at
    most ``tasks * requests_per_second`` requests per second; a retry after a
    timeout first waits ``pause_after_timeout`` seconds.  Speculative
    execution should stay off so no request is sent twice by a task copy.
    """

    def __init__(self, fetch: Callable[[str], tuple[str, int | None, str | None]],
                 tasks: int = 4, requests_per_second: float = 2.0,
                 pause_after_timeout: float = 2.0):
        self.fetch = fetch
        self.tasks = tasks
        self.pause = 1.0 / requests_per_second if requests_per_second > 0 else 0.0
        self.timeout_pause = pause_after_timeout

    def request(self, queries: DataFrame, query_col: str, attempt_col: str | None = None) -> DataFrame:
        fetch, pause, timeout_pause = self.fetch, self.pause, self.timeout_pause
        has_previous = "previous_status" in queries.columns
        out_schema = T.StructType(queries.schema.fields + [
            T.StructField("status", T.StringType()), T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType())])

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                answers = []
                previous = pdf["previous_status"] if has_previous else [None] * len(pdf)
                for q, prev in zip(pdf[query_col], previous):
                    if prev == "timeout" and timeout_pause:
                        time.sleep(timeout_pause)
                    answers.append(fetch(q))
                    if pause:
                        time.sleep(pause)
                rep = pd.DataFrame(answers, columns=["status", "http_status", "body"],
                                   index=pdf.index)
                rep["http_status"] = rep["http_status"].astype("Int32")
                yield pd.concat([pdf, rep], axis=1)

        return queries.repartition(self.tasks).mapInPandas(call, out_schema)


def http_fetcher(base_url: str, param: str, extra: dict[str, str] | None = None,
                 timeout: float = 10.0) -> Callable[[str], tuple[str, int | None, str | None]]:
    """A ``fetch`` for :class:`LiveTransport`: GET ``base_url?param=<query>``
    with the query URL-encoded.

    The ``+`` before ``inauthor:`` separates two terms, so it is sent as a space.  No answer in
    time is a ``timeout``; any other failure, also a broken or undecodable reply, an ``error``.
    """
    import http.client
    import urllib.error
    import urllib.parse
    import urllib.request

    def fetch(query: str):
        args = {param: query.replace("+inauthor:", " inauthor:"), **(extra or {})}
        url = f"{base_url}?{urllib.parse.urlencode(args)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return "ok", resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return "error", err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as err:
            late = isinstance(err, TimeoutError) or isinstance(getattr(err, "reason", None), TimeoutError)
            return ("timeout", None, None) if late else ("error", None, str(err))

    return fetch
