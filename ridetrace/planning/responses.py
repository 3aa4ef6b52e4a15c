"""Parse stored trip-planner JSON responses and flatten them to one row per leg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import stop_id_of, whole_number
from ridetrace.functions.times import from_epoch_ms
from ridetrace.operators.frames import with_pushdown_barrier
from ridetrace.operators.groups import top_n_per_group
from ridetrace.operators.statistics import (
    SUMMARY_STATS,
    describe,
    unit_conversion_exprs,
)
from ridetrace.schemas import REQUEST_KEY

# Read leaf fields as strings so that a single type mismatch doesn't invalidate the whole response.
_LEG = """
    struct<startTime: string, endTime: string, mode: string, route: string,
        from: struct<stopId: string>, to: struct<stopId: string>>"""
_PLAN_DDL = f"struct<date: string, itineraries: array<struct<legs: array<{_LEG}>>>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``plan`` and a ``status`` of ``good``, ``no_plan`` or ``unreadable``.

    Spark's JSON parser ignores trailing text after the first value. To detect it, the body is
    wrapped in a two-element array with its own hash as a sentinel. The body can't contain its own
    hash, so the sentinel is the second and last element only if the body is exactly one complete
    JSON value.

    The parser also discards an entire array if one element is malformed, so responses that don't
    parse completely fall back to element-by-element parsing. ``response_json`` is retained only
    when the status is not ``good``.
    """
    body = F.col("response_json")
    sentinel = F.xxhash64(body).cast("string")
    envelope = F.concat(F.lit("["), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parts = F.from_json(
        envelope,
        f"array<struct<plan: {_PLAN_DDL}, seal: string>>",
        _STRICT_JSON_OPTIONS,
    )
    has_all_legs = F.expr(
        "forall(get(parts, 0).plan.itineraries, each -> each.legs IS NOT NULL)"
    )
    is_fully_parsed = (
        (F.size("parts") == 2) & (F.get("parts", 1)["seal"] == sentinel) & has_all_legs
    )
    is_valid_json = F.get(
        F.from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).contains(sentinel)
    parsed_body = F.when(
        is_fully_parsed, F.struct(F.get("parts", 0)["plan"].alias("plan"))
    ).when(is_valid_json, F.struct(_parse_plan_by_element(body).alias("plan")))
    status_expr = """
        CASE
            WHEN answer IS NULL THEN 'unreadable'
            WHEN answer.plan.itineraries IS NULL THEN 'no_plan'
            ELSE 'good'
        END AS status"""
    return (
        with_pushdown_barrier(
            with_pushdown_barrier(responses, parts=parts), answer=parsed_body
        )
        .selectExpr(*responses.columns, "answer.plan", status_expr)
        .withColumn("response_json", F.expr("IF(status = 'good', NULL, response_json)"))
    )


def _parse_plan_by_element(body: Column) -> Column:
    def parse_itinerary(itinerary_json: Column) -> Column:
        raw_legs = F.from_json(
            itinerary_json, "legs array<string>", _STRICT_JSON_OPTIONS
        )["legs"]
        parsed_legs = F.transform(
            raw_legs, lambda leg: F.from_json(leg, _LEG, _STRICT_JSON_OPTIONS)
        )
        return F.struct(parsed_legs.alias("legs"))

    shallow_schema = "plan struct<date: string, itineraries: array<string>>"
    plan = F.from_json(body, shallow_schema, _STRICT_JSON_OPTIONS)["plan"]
    itineraries = F.transform(plan["itineraries"], parse_itinerary)
    return F.struct(plan["date"].alias("date"), itineraries.alias("itineraries"))


def get_latest_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest response to each request, dropping the raw JSON before the shuffle."""
    return top_n_per_group(
        parsed_responses.drop("response_json"), REQUEST_KEY, [F.desc("fetched_at")]
    )


def explode_legs(parsed_responses: DataFrame) -> DataFrame:
    """Explode plans to one row per leg, numbered by position. Only bus legs have stop IDs."""
    start_ms = whole_number("leg.startTime")
    end_ms = whole_number("leg.endTime")
    is_bus = F.expr("leg.mode = 'BUS'")
    return (
        parsed_responses.selectExpr(
            *REQUEST_KEY,
            "plan.date",
            "posexplode(plan.itineraries) AS (position, itinerary)",
        )
        .selectExpr("*", "posexplode(itinerary.legs) AS (step, leg)")
        .select(
            "service_date",
            "request_id",
            F.expr("position + 1 AS itinerary_id"),
            F.expr("step + 1 AS leg_id"),
            F.to_date(from_epoch_ms(whole_number("date"))).alias("plan_date"),
            from_epoch_ms(start_ms).alias("start_utc"),
            from_epoch_ms(end_ms).alias("end_utc"),
            F.expr("leg.mode AS leg_mode"),
            F.expr("nullif(leg.route, '') AS route"),
            F.when(is_bus, stop_id_of("leg.from.stopId")).alias("from_stop_id"),
            F.when(is_bus, stop_id_of("leg.to.stopId")).alias("to_stop_id"),
            ((end_ms - start_ms) / 60_000).alias("duration_mins"),
        )
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return the legs of each request's latest response, or no rows if that response failed."""
    return explode_legs(get_latest_responses(parse_responses(responses)))


def summarize_latency(responses: DataFrame) -> DataFrame:
    """Return daily attempt counts, distinct request counts and planner latency statistics."""
    attempts = responses.select(*REQUEST_KEY, "fetched_at", "latency_s").distinct()
    counts = attempts.groupBy("service_date").agg(
        F.count("*").alias("attempts"), F.count_distinct("request_id").alias("requests")
    )
    latency_stats = describe(attempts, "latency_s", ["service_date"])
    return counts.join(latency_stats, "service_date", "left").selectExpr(
        *counts.columns,
        "coalesce(n, 0) AS timed",
        *unit_conversion_exprs(SUMMARY_STATS, "s"),
    )
