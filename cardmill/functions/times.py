"""Countdown parsing and arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    call_function,
    coalesce,
    create_map,
    expr,
    left,
    length,
    lit,
    pmod,
    right,
    split,
    trunc,
    when,
)

from cardmill.functions.text import all_matches

MICROS_PER_SECOND = 1_000_000
UNIT_SECONDS = {"d": 86_400, "h": 3_600, "m": 60, "s": 1}
MAX_COUNTDOWN_SECONDS = 10**9

# IANA zone IDs that the JVM accepts but does not list as available.
_FIXED_ZONES = ("EST", "HST", "MST")


def seconds_left(countdown: Column) -> Column:
    """Parse a countdown such as ``2d 4h left`` into seconds; null if unparseable or above ``MAX_COUNTDOWN_SECONDS``."""
    seconds_per_unit = create_map(
        *(lit(value) for entry in UNIT_SECONDS.items() for value in entry)
    )

    def add_component(acc: Column, component: Column) -> Column:
        count = left(component, length(component) - 1).cast("double")
        return (
            coalesce(acc, lit(0.0)) + count * seconds_per_unit[right(component, lit(1))]
        )

    return aggregate(
        all_matches(countdown, f"(?<![0-9])[0-9]++[{''.join(UNIT_SECONDS)}]"),
        lit(None).cast("double"),
        add_component,
        lambda total: when(total <= MAX_COUNTDOWN_SECONDS, total.cast("long")),
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp + seconds * expr("INTERVAL '1' SECOND")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``, aligned to the Unix epoch."""
    microsecond = timedelta(microseconds=1)
    return timestamp - pmod(epoch_micros(timestamp), lit(step // microsecond)) * lit(
        microsecond
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(timestamp.cast("date"), "week")


def known_zone(name: Column) -> Column:
    """Return ``name`` if it is an IANA time zone supported by Spark, otherwise null."""
    jvm_zones = (
        SparkSession.active()
        ._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    valid_zones = [
        zone for zone in [*jvm_zones, *_FIXED_ZONES] if not zone.startswith("SystemV/")
    ]
    return when(array_contains(split(lit(" ".join(valid_zones)), " "), name), name)
