"""Fetching payloads from the game service.

Requests are a DataFrame of keys plus a relative ``path``.  They are
spread over ``partitions`` tasks (which bounds how many requests are in
flight at once) and each task calls a transport for its rows inside
``mapInPandas``.  Responses come back with their keys, status, body and
landing time, and should be landed (written) before anything parses them:
Spark may retry a task, and a landed table makes the fetch happen once.

A transport is any picklable callable ``path -> (status, body)``.

A service answers a whole DataFrame of requests: ``live_service`` over a
transport, ``recorded_service`` from a table of recorded answers, for jobs
that must run without a network.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

Transport = Callable[[str], tuple[int | None, str | None]]
Service = Callable[[DataFrame], DataFrame]

# What the service answers to a path that it does not know.
NOT_FOUND = (404, '{"detail":"Not found."}')


class HttpTransport:
    """GET ``base_url + path``; the status and body text, or (None, None)
    when the service cannot be reached."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/") + "/"
        self.timeout = timeout

    def __call__(self, path: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(self.base_url + path.lstrip("/"), timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _fetcher(transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times, errors = [], [], [], []
            for path in batch["path"]:
                try:
                    status, body = transport(path)
                    error = None if status is not None else "unreachable"
                except Exception as e:  # a failing request must not fail the task
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
                errors.append(error)
            out = batch.copy()
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["fetched_at"] = pd.to_datetime(times, utc=True)
            out["error"] = errors
            yield out

    return fetch


def fetch_payloads(requests: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """One response per request row: the request columns, then
    ``http_status``, ``body``, ``fetched_at`` and ``error``."""
    schema = StructType(
        requests.schema.fields
        + [
            StructField("http_status", IntegerType()),
            StructField("body", StringType()),
            StructField("fetched_at", TimestampType()),
            StructField("error", StringType()),
        ]
    )
    return requests.repartition(partitions).mapInPandas(_fetcher(transport), schema)


def live_service(transport: Transport, partitions: int = 8) -> Service:
    """Answers requests by calling ``transport``."""
    return lambda requests: fetch_payloads(requests, transport, partitions)


def recorded_service(recording: DataFrame) -> Service:
    """Answers requests from ``recording`` (``path``, ``http_status``,
    ``body``), in which an answer may be recorded more than once."""
    answers = recording.select("path", "http_status", "body").dropDuplicates(["path"])
    status, body = NOT_FOUND

    def answer(requests: DataFrame) -> DataFrame:
        return requests.join(answers, "path", "left").select(
            *[requests[c] for c in requests.columns],
            F.coalesce("http_status", F.lit(status)).alias("http_status"),
            F.when(F.col("http_status").isNull(), body).otherwise(F.col("body")).alias("body"),
            F.current_timestamp().alias("fetched_at"),
            F.lit(None).cast("string").alias("error"),
        )

    return answer


def land_payloads(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once, so that later steps read stored bodies;
    returns them as stored."""
    responses.write.parquet(path)
    return responses.sparkSession.read.schema(responses.schema).parquet(path)
