"""Parse and normalise route codes, stop ids, bus codes and match issue labels."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName, as_column

# Line code reported by a bus that is out of service.
OUT_OF_SERVICE_LINE = "REC"

# Label for a stop time that was interpolated because no ping matched the stop.
INTERPOLATED = "BETWEEN"


class MatchIssue(IntEnum):
    """Match quality labels and codes for a matched ping."""

    NO_PROBLEM = 0
    NO_SHAPE = -1
    TRIP_PROBLEM = -2
    OUTLIER_POINT = -3


def problem_label(code: ColumnOrName) -> Column:
    """Map a ``MatchIssue`` code to its label. A missing code indicates an interpolated time."""
    labels = F.create_map(
        *(F.lit(x) for issue in MatchIssue for x in (issue.value, issue.name))
    )
    return F.coalesce(F.try_element_at(labels, code), F.lit(INTERPOLATED))


def is_out_of_service(
    line_code: ColumnOrName, out_of_service_line: str = OUT_OF_SERVICE_LINE
) -> Column:
    """Return whether the line code marks the bus as out of service; false for a null code."""
    return F.equal_null(line_code, F.lit(out_of_service_line))


def _strip_float_suffix(text: ColumnOrName) -> Column:
    has_suffix = F.endswith(text, F.lit(".0"))
    return F.when(has_suffix, F.left(text, F.length(text) - 2)).otherwise(
        as_column(text)
    )


def normalize_route(route: ColumnOrName) -> Column:
    """Normalise a route code: ``21``, ``21.0`` and ``021`` give ``021``; ``903A`` is unchanged."""
    stripped = _strip_float_suffix(route)
    return F.lpad(stripped, F.greatest(F.length(stripped), F.lit(3)), F.lit("0"))


def whole_number(text: ColumnOrName, kind: str = "bigint") -> Column:
    """Parse an integer such as ``491551`` or ``491551.0``; return null for anything else."""
    return _strip_float_suffix(text).try_cast(kind)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal. Unlike a cast, this returns null for ``NaN``, ``1e3`` and ``2f``."""
    is_plain_decimal = F.rlike(text, F.lit(r"\A[+-]?(\d+\.?\d*|\.\d+)\z"))
    return F.when(is_plain_decimal, as_column(text).try_cast("double"))


def stop_id_of(qualified_id: ColumnOrName) -> Column:
    """Extract the stop id from a planner's ``agency:stop`` id; null if it is not an integer."""
    return F.split_part(qualified_id, F.lit(":"), F.lit(2)).try_cast("bigint")


def is_turnstile(bus_code: ColumnOrName) -> Column:
    """Return whether a tap was made at a station turnstile, identified by an all-digit code."""
    return F.rlike(bus_code, F.lit(r"\A[0-9]+\z"))


def tap_kind(bus_code: ColumnOrName) -> Column:
    """Classify a tap as ``terminal`` (turnstile), ``vehicle`` (bus) or ``unknown`` (null code)."""
    return (
        F.when(F.isnull(bus_code), "unknown")
        .when(is_turnstile(bus_code), "terminal")
        .otherwise("vehicle")
    )
