"""Fetching the paged directory API on executors.

A table of page URLs is spread over tasks; each task requests its pages with retries and
returns one row per HTTP attempt, the same shape as the recorded response log
(`api_responses`), so bronze ingestion treats live fetches and recorded ones alike. The
number of partitions of the URL table bounds how many requests run at once.

The transport is a plain function `(url, timeout_s) -> (status, content_type, body)` that
raises on a network error or timeout; tests inject one that reads local files.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Transport = Callable[[str, float], tuple]

ATTEMPT_SCHEMA = (
    "request_id long, url string, page int, per_page int, attempt int, requested_at timestamp, "
    "status int, elapsed_ms int, content_type string, body string, error string"
)


def urllib_transport(url: str, timeout_s: float) -> tuple:
    """HTTP GET with the standard library; HTTP error statuses are returned, not raised."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return response.status, response.headers.get("Content-Type"), response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type") if err.headers else None, err.read().decode("utf-8", "replace")


def is_json(body: str | None) -> bool:
    """Whether `body` is a complete JSON document."""
    if body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def _retryable(status: int | None) -> bool:
    """Network errors, timeouts and every 4xx/5xx answer get another attempt."""
    return status is None or status >= 400


def request_with_retry(
    url: str, transport: Transport, attempts: int = 3, delay_s: float = 2.0, timeout_s: float = 5.0
) -> list[dict]:
    """Request `url` until it answers 200 with a JSON body, at most `attempts` times with
    `delay_s` seconds between attempts. Every attempt is returned; the caller decides from
    the last one whether the page was fetched. A 2xx or 3xx other than 200, or a 200 whose
    body is not JSON, ends the loop at once: repeating the request would not change the answer."""
    rows = []
    for attempt in range(1, attempts + 1):
        started = time.time()
        status = content_type = body = error = None
        try:
            status, content_type, body = transport(url, timeout_s)
        except Exception as exc:  # network errors and timeouts are recorded per attempt
            error = f"{type(exc).__name__}: {exc}"
        rows.append(
            {
                "attempt": attempt,
                "requested_at": dt.datetime.fromtimestamp(started, dt.timezone.utc),
                "status": status,
                "elapsed_ms": int((time.time() - started) * 1000),
                "content_type": content_type,
                "body": body,
                "error": error,
            }
        )
        if status == 200 and is_json(body):
            break
        if status is not None and 200 <= status < 400:
            rows[-1]["error"] = "status 200 without a JSON body" if status == 200 else f"status {status}"
            break
        if attempt < attempts and _retryable(status):
            time.sleep(delay_s)
    return rows


def fetch_with_retry(
    pages: DataFrame,
    transport: Transport | None = None,
    attempts: int = 3,
    delay_s: float = 2.0,
    timeout_s: float = 5.0,
    concurrency: int = 4,
) -> DataFrame:
    """Fetch every page of `pages` (columns url, page, per_page) on executors, retrying
    each failed request up to `attempts` attempts in total. Each task keeps up to
    `concurrency` requests in flight, so the number of partitions times `concurrency`
    bounds the load on the API.

    Returns one row per attempt with a request_id unique within the result. The result
    depends on the remote side, so write it out before using it more than once.
    """
    send = transport or urllib_transport

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(batch.itertuples(index=False))
            with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
                results = list(pool.map(lambda r: request_with_retry(r.url, send, attempts, delay_s, timeout_s), rows))
            out = []
            for row, tries in zip(rows, results):
                for attempt in tries:
                    out.append({"url": row.url, "page": row.page, "per_page": row.per_page, **attempt})
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")])
            frame["request_id"] = 0
            yield frame

    fetched = pages.select("url", "page", "per_page").mapInPandas(fetch_partition, ATTEMPT_SCHEMA)
    # Unique ids without a shuffle: partition index in the high bits, position in the low.
    return fetched.withColumn("request_id", F.monotonically_increasing_id())


def fetch_json(pages: DataFrame, transport: Transport | None = None, timeout_s: float = 5.0) -> DataFrame:
    """One request per page, without retries: `fetch_with_retry` with a single attempt."""
    return fetch_with_retry(pages, transport, attempts=1, timeout_s=timeout_s)


def page_urls(spark: SparkSession, base_url: str, pages: int, per_page: int = 50, partitions: int | None = None) -> DataFrame:
    """The URL table of pages 1..pages of a paged endpoint."""
    ids = spark.range(1, pages + 1, numPartitions=partitions)
    sep = "&" if "?" in base_url else "?"
    return ids.select(
        F.concat(F.lit(f"{base_url}{sep}page="), F.col("id").cast("string"), F.lit(f"&per_page={per_page}")).alias("url"),
        F.col("id").cast("int").alias("page"),
        F.lit(per_page).cast("int").alias("per_page"),
    )
