"""Trip validity rules as named Column predicates.

Each rule returns a Column that is true when a row passes.  Comparisons with
NULL yield NULL, which ``where`` treats as failing; ``fails()`` turns a rule
into a strict boolean for counting and routing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions import built_once

# Columns a trip must carry (non-NULL, and not NaN where numeric).
REQUIRED_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "fare_amount",
    "pickup_location_id",
    "dropoff_location_id",
)
_DOUBLE_REQUIRED = ("trip_distance", "fare_amount")

# Validity bounds: distance and fare are open intervals, passengers (0, 6].
MAX_DISTANCE_MILES = 200.0
MAX_FARE = 1000.0
MAX_PASSENGERS = 6
# Plausibility caps applied after the metrics are derived.
MAX_SPEED_MPH = 100.0
MAX_DURATION_MIN = 300.0


def whole_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch, cut to the whole second."""
    return F.unix_timestamp(F.col(ts) if isinstance(ts, str) else ts)


def duration_seconds(pickup: str = "pickup_ts", dropoff: str = "dropoff_ts") -> Column:
    """Whole-second difference; 08:30:00.9 to 08:30:01.1 counts as 1 s."""
    return whole_seconds(dropoff) - whole_seconds(pickup)


def has_required_fields() -> Column:
    checks = [F.col(c).isNotNull() for c in REQUIRED_COLUMNS]
    checks += [~F.isnan(F.col(c)) for c in _DOUBLE_REQUIRED]
    return reduce(lambda a, b: a & b, checks)


def distance_in_range(max_miles: float = MAX_DISTANCE_MILES) -> Column:
    d = F.col("trip_distance")
    return (d > 0) & (d < max_miles)


def fare_in_range(max_fare: float = MAX_FARE) -> Column:
    f = F.col("fare_amount")
    return (f > 0) & (f < max_fare)


def passengers_in_range(max_passengers: int = MAX_PASSENGERS) -> Column:
    p = F.col("passenger_count")
    return (p > 0) & (p <= max_passengers)


def positive_duration() -> Column:
    return duration_seconds() > 0


def below_speed_cap(max_mph: float = MAX_SPEED_MPH) -> Column:
    return F.col("speed_mph") < max_mph


def below_duration_cap(max_minutes: float = MAX_DURATION_MIN) -> Column:
    return F.col("trip_duration_min") < max_minutes


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column


@built_once
def cleaning_rules() -> list[Rule]:
    """The record-level rules, in the order a failure is reported."""
    return [
        Rule("missing_field", has_required_fields()),
        Rule("distance_range", distance_in_range()),
        Rule("fare_range", fare_in_range()),
        Rule("passenger_range", passengers_in_range()),
        Rule("non_positive_duration", positive_duration()),
    ]


@built_once
def cap_rules() -> list[Rule]:
    """Plausibility caps on derived metrics, after the cleaning rules."""
    return [
        Rule("speed_cap", below_speed_cap()),
        Rule("duration_cap", below_duration_cap()),
    ]


def fails(rule: Rule | Column) -> Column:
    """Strict boolean: true when the rule does not hold (NULL counts as failing)."""
    passes = rule.passes if isinstance(rule, Rule) else rule
    return ~F.coalesce(passes, F.lit(False))


def all_pass(rules: list[Rule]) -> Column:
    """Conjunction of rules, written plainly so range tests reach the scan."""
    return reduce(lambda a, b: a & b, [r.passes for r in rules])


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule a row fails, NULL if it passes all of them."""
    expr = None
    for rule in rules:
        expr = (F.when(fails(rule), F.lit(rule.name)) if expr is None
                else expr.when(fails(rule), F.lit(rule.name)))
    return expr
