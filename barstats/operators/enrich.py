"""Per-bar projections: New York time, calendar parts, bar range and market session.

Pure projections, so they fuse into the scan's generated code and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.functions.expr import session_of, weekday_name
from barstats.schemas import BAR_COLUMNS
from barstats.settings import DEFAULT, Settings


def to_market_time(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Read ``ts_local`` as wall time in the source zone and give New York wall time ``ts``.

    ``convert_timezone`` on a zone-less timestamp does not consult the session time zone,
    so results are the same on every cluster. At the autumn change two source times map to
    one New York time; ordering therefore always uses the source time.
    """
    return raw.withColumn(
        "ts",
        F.convert_timezone(F.lit(settings.source_zone), F.lit(settings.market_zone), F.col("ts_local")),
    )


def with_calendar(bars: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return bars.select(
        "*",
        F.to_date(ts).alias("trade_date"),
        F.date_format(ts, "HH:mm:ss").alias("time_of_day"),
        weekday_name(ts).alias("weekday"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
    )


def with_bar_range(bars: DataFrame) -> DataFrame:
    return bars.withColumn("bar_range", F.col("high") - F.col("low"))


def with_session(bars: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return bars.withColumn("session", session_of("ts", settings.sessions, settings.fallback_session))


def enrich_bars(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All enrichment steps, with columns in the bar store's order."""
    out = with_session(with_bar_range(with_calendar(to_market_time(raw, settings))), settings)
    return out.select(*BAR_COLUMNS)
