"""Harvesting a paged REST API into the raw response table.

The HTTP call itself is injected: ``fetch(feed, request, page)`` returns
``(http_status, body)``.  Requests are spread over tasks with
``mapInPandas``; each task walks one request's pages in order and stops at
the first failed or empty page, or the last one that the feed announces, so
one request never spans tasks and a task holds one request's pages at most.  Fetches must be
safe to repeat (tasks retry); results are landed once and read back before
any reuse.  The output has the layout of the ``api_responses`` table, so
the harvest jobs run unchanged on live or stored responses.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "run_id BIGINT, feed STRING, request STRING, page INT, http_status INT, fetched_at TIMESTAMP_NTZ, body STRING"
)

Fetch = Callable[[str, str, "int | None"], "tuple[int, str | None]"]


def _has_next(status: int, body: str | None, page: int) -> bool:
    """Whether the page is good and not the last one announced."""
    if status != 200 or body is None:
        return False
    try:
        doc = json.loads(body)
        return bool(doc.get("results")) and page < (doc.get("total_pages") or page + 1)
    except (ValueError, AttributeError, TypeError):
        return False


def _with_ids(df: DataFrame) -> DataFrame:
    rid = F.abs(F.xxhash64("run_id", "feed", "request", "page", "fetched_at"))
    return df.select(rid.alias("response_id"), "*")


def fetch_pages(requests: DataFrame, fetch: Fetch, max_pages: int | None = None) -> DataFrame:
    """Page responses for each (run_id, feed, request) row, pages 1 upward,
    stopping after the first failed or empty page or the feed's last one.
    ``max_pages`` is for callers who want fewer."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_id, feed, request in batch[["run_id", "feed", "request"]].itertuples(index=False):
                out = []
                for page in count(1) if max_pages is None else range(1, max_pages + 1):
                    status, body = fetch(feed, request, page)
                    out.append((run_id, feed, request, page, status, _dt.datetime.now(), body))
                    if not _has_next(status, body, page):
                        break
                yield pd.DataFrame(out, columns=["run_id", "feed", "request", "page", "http_status", "fetched_at", "body"])

    keyed = requests.select("run_id", "feed", "request").distinct()
    spread = keyed.repartition("run_id", "feed", "request")
    return _with_ids(spread.mapInPandas(walk, RESPONSE_SCHEMA))


def fetch_each(wanted: DataFrame, fetch: Fetch, rate_per_second: float = 1.0, tasks: int = 1) -> DataFrame:
    """One response for each distinct (run_id, feed, request, page) row; page is
    null for details.  Failures are kept as responses (status, NULL body) so the
    caller decides.  The overall request rate is split evenly over ``tasks``
    parallel callers."""
    per_task_gap = tasks / rate_per_second if rate_per_second > 0 else 0.0

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for run_id, feed, request, page in batch.itertuples(index=False):
                wait = last + per_task_gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                page = None if pd.isna(page) else int(page)
                status, body = fetch(feed, request, page)
                out.append((run_id, feed, request, page, status, _dt.datetime.now(), body))
            yield pd.DataFrame(out, columns=["run_id", "feed", "request", "page", "http_status", "fetched_at", "body"])

    distinct = wanted.select("run_id", "feed", "request", "page").distinct().repartition(tasks)
    return _with_ids(distinct.mapInPandas(call, RESPONSE_SCHEMA))


def fetch_by_key(keys: DataFrame, fetch: Fetch, feed: str = "movie", rate_per_second: float = 1.0, tasks: int = 1) -> DataFrame:
    """One detail response per distinct (run_id, key)."""
    page = F.lit(None).cast("int").alias("page")
    wanted = keys.select("run_id", F.lit(feed).alias("feed"), F.col("key").cast("string").alias("request"), page)
    return fetch_each(wanted, fetch, rate_per_second, tasks)


def land_responses(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write responses once and return them read back, so later steps never
    call the API again.  Responses to the same request of a run are replaced, so
    a repeated harvest stores no page twice and loses none of other requests.
    Film details are kept by harvest, since each has a request of its own."""
    paged = F.col("page").isNotNull()
    stored = responses.withColumn("asked", F.when(paged, F.sha1("request")).otherwise("details"))
    writer = stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id", "feed", "asked").parquet(path)
    return spark.read.parquet(path).drop("asked")


def add_responses(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Store responses beside those of the same requests already at ``path``;
    return all of them.  A batch gets a partition of its own, so none is lost."""
    batch = responses.withColumn("asked", F.lit(f"again-{uuid.uuid4().hex}"))
    writer = batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id", "feed", "asked").parquet(path)
    return spark.read.parquet(path).drop("asked")
