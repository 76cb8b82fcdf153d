"""Settings shared by every job: time zones, session windows, data bounds and rule cut-offs.

All of them are fields of one frozen dataclass so a job can be run with other values
(for another market, another terminal clock or stricter bounds) without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Market sessions in New York wall time, in priority order: the first window that holds a
# bar's time of day wins, and a time that no window holds belongs to the fallback session.
# Windows are half-open [start, end) in "HH:MM" and may wrap past midnight.
DEFAULT_SESSIONS: tuple[tuple[str, str, str], ...] = (
    ("ASIA", "19:00", "04:00"),
    ("EUROPE", "03:00", "12:00"),
    ("NY", "09:30", "17:00"),
)

# Labels, each tuple in its tie-break order.
SESSION_NAMES = ("ASIA", "EUROPE", "NY")
DAY_CLASSES = ("STRONG", "INTERMEDIATE", "SIDEWAYS")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")


@dataclass(frozen=True)
class Settings:
    source_zone: str = "America/Argentina/Buenos_Aires"
    market_zone: str = "America/New_York"
    sessions: tuple[tuple[str, str, str], ...] = DEFAULT_SESSIONS
    fallback_session: str = "NY"
    # Validation bounds: prices outside [price_min, price_max] and volume below
    # min_volume are errors; the bounds themselves pass.
    price_min: float = 1000.0
    price_max: float = 50000.0
    min_volume: int = 0
    check_high_low: bool = True
    check_containment: bool = True
    gap_minutes: float = 5.0
    # Day classes: fractions of the contract's day-range distribution.
    class_low: float = 0.3333
    class_high: float = 0.6667
    outlier_sigmas: float = 2.0
    threshold_fractions: tuple[float, ...] = (0.3333, 0.5, 0.6667, 0.75, 0.9)
    marker_fractions: tuple[float, float] = (0.33, 0.67)
    min_streak: int = 3
    top_k: int = 5
    histogram_bins: int = 30
    # Rule cut-offs, in percent.
    weekday_rule_min: float = 45.0
    weekday_high: float = 50.0
    session_rule_min: float = 60.0
    session_high: float = 70.0
    session_min_cases: int = 4
    streak_rule_min: float = 50.0
    streak_high: float = 65.0
    streak_min_cases: int = 4
    # Monthly trend and variability labels.
    trend_slope: float = 10.0
    cv_high: float = 30.0
    cv_moderate: float = 15.0
    strong_band_high: float = 40.0
    strong_band_moderate: float = 25.0
    # Walk-forward classification needs this many earlier days.
    walk_forward_min_days: int = 20


DEFAULT = Settings()
