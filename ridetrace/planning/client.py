"""Send requests to a trip planner service from Spark tasks and store the responses."""

import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.times import from_epoch_ms
from ridetrace.operators.groups import top_n_per_group
from ridetrace.operators.statistics import (
    SUMMARY_STATS,
    describe,
    unit_conversion_exprs,
)
from ridetrace.planning.legs import UTC_OFFSET_S
from ridetrace.schemas import PLAN_ANSWERS, PLAN_REQUESTS, REQUEST_KEY, to_ddl
from ridetrace.session import checkpoint, register_pickle_by_value
from ridetrace.sources.day_tables import DailyTable

register_pickle_by_value(__name__)

# HTTP statuses that a gateway returns when the upstream service is unavailable.
GATEWAY_ERRORS = (502, 503, 504)

_LOCAL_ZONE = timezone(timedelta(seconds=UTC_OFFSET_S))
_REPLY_COLUMNS = [
    "url",
    "fetched_at",
    "latency_s",
    "response_json",
    "http_status",
    "attempts",
]
_REPLY_DDL = to_ddl({name: PLAN_ANSWERS[name] for name in _REPLY_COLUMNS})
_REPLY_BUFFER_SIZE = 100
_INITIAL_BATCH_SIZE = 100
_TURNS = 2**40

_OUTCOME_EXPR = f"""
    CASE
        WHEN http_status = {HTTPStatus.OK} THEN 'answered'
        WHEN http_status NOT IN {GATEWAY_ERRORS} THEN 'refused'
        ELSE 'unavailable'
    END"""


def http_get(url: str, timeout_s: float = 60) -> str:
    """Send a GET request to ``url`` and return the response body."""
    with urllib.request.urlopen(url, timeout=timeout_s) as response:
        return response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class PlannerClient:
    """An HTTP client for the planner service, with a concurrency limit and retries.

    At most ``connections`` requests are in flight at a time, regardless of cluster size. Only
    connection errors, timeouts and gateway errors are retried, up to ``attempts`` calls in total.
    """

    base_url: str
    get: Callable[[str], str] = http_get
    connections: int = 8
    attempts: int = 3
    backoff_s: float = 1.0

    def replies(self, urls: DataFrame) -> DataFrame:
        """Fetch each of the distinct ``urls`` and return the response to its last attempt."""
        return urls.repartition(self.connections, "url").mapInArrow(
            self._ask_all, _REPLY_DDL
        )

    def ask(
        self, url: str
    ) -> tuple[datetime, float | None, str | None, int | None, int]:
        """Fetch ``url`` with retries and exponential backoff.

        Returns the last attempt's timestamp, latency, body and status, and the attempt count.
        """
        for attempt in range(1, self.attempts + 1):
            start_time, body = time.perf_counter(), None
            try:
                body, status = self.get(f"{self.base_url.rstrip('/')}/{url}"), int(
                    HTTPStatus.OK
                )
            except HTTPError as error:
                status = error.code
            except (OSError, HTTPException):
                status = None
            latency_s = status and time.perf_counter() - start_time
            if status not in (None, *GATEWAY_ERRORS) or attempt == self.attempts:
                break
            time.sleep(self.backoff_s * 2 ** (attempt - 1))
        return (
            datetime.now(_LOCAL_ZONE).replace(tzinfo=None),
            latency_s,
            body,
            status,
            attempt,
        )

    def _ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = (
            pa.timestamp("us"),
            pa.float64(),
            pa.string(),
            pa.int32(),
            pa.int32(),
        )
        for batch in batches:
            for offset in range(0, len(batch), _REPLY_BUFFER_SIZE):
                chunk = batch[offset : offset + _REPLY_BUFFER_SIZE]
                arrays = map(
                    pa.array, zip(*map(self.ask, chunk["url"].to_pylist())), arrow_types
                )
                yield pa.record_batch([*chunk.columns, *arrays], _REPLY_COLUMNS)


@dataclass(frozen=True)
class ReplayPlannerClient:
    """Replays a table of recorded responses, so that a study can be reproduced offline.

    Attempts for a URL receive its recorded responses in order, then count as connection errors.
    """

    recording: DataFrame
    attempts: int = 3

    def replies(self, urls: DataFrame) -> DataFrame:
        """Return each of the distinct ``urls`` with the recorded response to its last attempt."""
        now = from_epoch_ms(F.unix_millis(F.now()) + UTC_OFFSET_S * 1000)
        replayed = urls.join(self._last_replies, "url", "left")
        return replayed.withColumn("fetched_at", now).fillna(
            self.attempts, ["attempts"]
        )

    @cached_property
    def _last_replies(self) -> DataFrame:
        attempt_num = F.row_number().over(Window.partitionBy("url").orderBy("reply_id"))
        calls = self.recording.withColumn("attempts", attempt_num).filter(
            f"attempts <= {self.attempts}"
        )
        final_calls = calls.filter(
            f"status NOT IN {GATEWAY_ERRORS} OR attempts = {self.attempts}"
        )
        renames = {"status": "http_status", "body": "response_json"}
        return checkpoint(
            top_n_per_group(final_calls, ["url"], ["reply_id"]).withColumnsRenamed(
                renames
            )
        )


def fetch_plans(
    requests: DataFrame,
    response_table: DailyTable,
    planner: PlannerClient | ReplayPlannerClient,
    commit_every_s: float = 300,
    stop_after_s: float = float("inf"),
    retry_unavailable: bool = False,
) -> int:
    """Store an outcome for each request with a URL, and return how many needed the planner.

    Calls are deduplicated by URL, across days and runs. A request whose attempts all hit transient
    errors is stored as ``unavailable`` and doesn't fail the job. Stored outcomes are never fetched
    again, except ``unavailable`` ones when ``retry_unavailable`` is set; those are retried last.

    Responses are committed in batches sized to take ``commit_every_s``, which bounds the calls
    repeated after a task is killed. Fetching stops after the first batch to end past
    ``stop_after_s``.
    """
    stored = response_table.read()
    is_final = F.col("outcome") != "unavailable" if retry_unavailable else F.lit(True)
    attempted_urls = stored.groupBy("url").agg(F.bool_or(is_final).alias("is_final"))
    queue_position = F.pmod(F.xxhash64("url"), _TURNS) + F.expr(
        f"nvl2(is_final, {_TURNS}, 0)"
    )
    distinct_requests = (
        requests.select(*PLAN_REQUESTS).filter("url IS NOT NULL").distinct()
    )
    pending = distinct_requests.join(
        stored.filter(is_final), list(PLAN_REQUESTS), "left_anti"
    )
    pending = checkpoint(
        pending.join(attempted_urls, "url", "left").withColumn("turn", queue_position)
    )
    if not (cache_hits := pending.filter("is_final")).isEmpty():
        cached_responses = stored.join(cache_hits, "url", "left_semi").drop(
            *REQUEST_KEY
        )
        response_table.append(
            cache_hits.join(
                top_n_per_group(cached_responses, ["url"], _response_priority_order()),
                "url",
            )
        )
    queue = pending.filter("is_final IS NOT TRUE")
    range_counts = dict(
        queue.groupBy(F.expr(f"turn - turn % {_TURNS}")).count().collect()
    )

    deadline = time.monotonic() + stop_after_s
    batch_size = _INITIAL_BATCH_SIZE
    for start, request_count in sorted(range_counts.items()):
        range_end = start + _TURNS
        while start < range_end and batch_size:
            started_at = time.monotonic()
            end = min(range_end, start + _TURNS * batch_size // request_count + 1)
            batch = queue.filter(f"turn >= {start} AND turn < {end}")
            responses = checkpoint(planner.replies(batch.select("url").distinct()))
            response_table.append(batch.join(_with_outcome(responses), "url"))
            target_size = int(
                batch_size * commit_every_s / (time.monotonic() - started_at)
            )
            start = end
            batch_size = (
                max(target_size, _INITIAL_BATCH_SIZE)
                if time.monotonic() < deadline
                else 0
            )
    return sum(range_counts.values())


def _with_outcome(responses: DataFrame) -> DataFrame:
    body = F.expr(f"IF(http_status = {HTTPStatus.OK}, response_json, NULL)")
    return responses.withColumns(
        {"outcome": F.expr(_OUTCOME_EXPR), "response_json": body}
    )


def _response_priority_order() -> list[Column]:
    return [F.col("outcome") == "unavailable", F.desc("fetched_at")]


def get_current_responses(responses: DataFrame) -> DataFrame:
    """Return the final response per request and URL, or else its latest ``unavailable`` one."""
    is_unavailable = F.col("outcome") == "unavailable"
    key_cols = list(PLAN_REQUESTS)
    final = responses.filter(~is_unavailable)
    unavailable = responses.filter(is_unavailable).join(
        final.select(*key_cols), key_cols, "left_anti"
    )
    return final.unionByName(
        top_n_per_group(unavailable, key_cols, _response_priority_order())
    )


def get_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each request to its current response. Unsent ones are unavailable, with 0 attempts."""
    distinct_requests = requests.select(*PLAN_REQUESTS).distinct()
    return distinct_requests.join(
        get_current_responses(responses), list(PLAN_REQUESTS), "left"
    ).selectExpr(
        *PLAN_REQUESTS,
        "coalesce(outcome, 'unavailable') AS outcome",
        "coalesce(attempts, 0) AS attempts",
        "http_status AS status",
        "latency_s",
        "response_json",
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``get_request_outcomes`` into daily outcome counts and latency statistics."""
    outcome_types = ("answered", "refused", "unavailable")
    count_exprs = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in outcome_types
    )
    latency_stats = describe(outcomes, "latency_s", ["service_date"])
    summary = (
        outcomes.groupBy("service_date")
        .agg(*count_exprs)
        .join(latency_stats, "service_date", "left")
    )
    return summary.selectExpr(
        "service_date", *outcome_types, *unit_conversion_exprs(SUMMARY_STATS, "s")
    )
