"""Whole jobs: each composes operators, writes its outputs under one folder, returns tables.

Jobs start from roll-ups (classified days, sessions), which they write first and read back, so no
later output goes back to the bars, and a lost executor costs at most the stage being written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.operators import contracts as C
from barstats.operators import daily as D
from barstats.operators import monthly as M
from barstats.operators import patterns as P
from barstats.operators import reports as R
from barstats.operators import sessions as N
from barstats.operators.quality import dataset_summary, session_bar_counts
from barstats.settings import DEFAULT, Settings
from barstats.sources.export import DAY_EXPORT_COLUMNS, export_csv


@dataclass
class JobOutput:
    """The job's main table and its other outputs, by name."""

    main: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_all(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    return {name: _stored(df, f"{out}/{name}") for name, df in tables.items()}


def analyze_days(classified: DataFrame, out: str, settings: Settings = DEFAULT) -> JobOutput:
    """Classified days, their thresholds, streaks, class shares, top days and a CSV export."""
    classified = _stored(classified, f"{out}/classified")
    tables = _write_all(
        {
            "metric_thresholds": D.metric_thresholds(classified, ("day_range",), settings),
            "class_streaks": D.class_streaks(classified, settings),
            "class_distribution": D.class_distribution(classified),
            "top_days": D.top_days(classified, settings),
        },
        out,
    )
    export_csv(classified.select(*DAY_EXPORT_COLUMNS), f"{out}/days_csv")
    return JobOutput(classified, tables)


def analyze_sessions(sessions: DataFrame, classified: DataFrame, out: str) -> JobOutput:
    """The session roll-up with its distribution, dominance, correlations and class breakdown."""
    sessions = _stored(sessions, f"{out}/sessions")
    shares = N.session_range_share(sessions)
    pivot = N.session_range_pivot(sessions)
    dominant = N.dominant_session(sessions)
    outputs = {
        "session_distribution": N.session_distribution(shares, sessions),
        "dominant_session": dominant,
        "dominant_session_share": N.dominant_session_share(dominant),
        "session_correlations": N.session_correlations(pivot, sessions),
        "session_day_correlations": N.session_day_correlations(shares),
        "session_range_by_class": N.session_range_by_class(sessions, classified),
    }
    return JobOutput(sessions.select(*N.SESSION_COLUMNS), {"sessions_full": sessions, **_write_all(outputs, out)})


def analyze_patterns(classified: DataFrame, sessions: DataFrame, out: str, settings: Settings = DEFAULT) -> JobOutput:
    pivot = N.session_range_pivot(sessions)
    tables = _write_all(
        {
            "weekday_probabilities": P.weekday_probabilities(classified),
            "session_follow_through": P.session_follow_through(pivot, settings=settings),
            "post_streak_probabilities": P.post_streak_probabilities(classified, settings),
        },
        out,
    )
    rules = _stored(
        P.rule_book(tables["weekday_probabilities"], tables["session_follow_through"],
                    tables["post_streak_probabilities"], settings),
        f"{out}/rule_book",
    )
    return JobOutput(rules, tables)


def analyze_months(classified: DataFrame, out: str, settings: Settings = DEFAULT) -> JobOutput:
    months = _stored(M.monthly_stats(classified), f"{out}/monthly_stats")
    trend = _stored(M.monthly_trend(months, settings), f"{out}/monthly_trend")
    ranking = _stored(M.monthly_ranking(months), f"{out}/monthly_ranking")
    tables = _write_all(
        {
            "monthly_extremes": M.monthly_extremes(months),
            "monthly_variability": M.monthly_variability(months, settings),
            "monthly_evolution": M.monthly_evolution(months, trend, settings),
        },
        out,
    )
    export_csv(ranking.repartition("contract"), f"{out}/months_csv", contract_column=True)
    return JobOutput(ranking, {"monthly_stats": months, "monthly_trend": trend, **tables})


def compare_contracts(classified: DataFrame, sessions: DataFrame, pairs: DataFrame, out: str) -> JobOutput:
    metrics = _stored(C.contract_metrics(classified), f"{out}/contract_metrics")
    activity = C.contract_session_activity(sessions)
    main = _stored(metrics.join(activity, "contract", "left"), f"{out}/comparison")
    tables = _write_all(
        {
            "contract_ratios": C.contract_ratios(metrics, pairs),
            "contract_correlation": C.contract_correlation(classified, pairs),
            "contract_overlay": C.contract_overlay(classified, pairs),
            "contract_picks": C.contract_picks(metrics),
        },
        out,
    )
    export_csv(main, f"{out}/comparison_csv", per_contract=False)
    return JobOutput(main, tables)


def report_tables(classified: DataFrame, sessions: DataFrame, day_correlations: DataFrame,
                  correlations: DataFrame, dominant_share: DataFrame, out: str) -> dict[str, DataFrame]:
    weekday_table = D.weekday_class_table(classified)
    return _write_all(
        {
            "weekday_class_table": weekday_table,
            "weekday_session_matrix": R.weekday_session_matrix(sessions),
            "range_histogram": R.range_histogram(classified),
            "range_markers": R.range_markers(classified),
            "class_timeline": R.class_timeline(classified),
            "session_regression": N.session_regression(N.session_range_pivot(sessions)),
            "weekday_class_counts": R.weekday_class_counts(classified),
            "executive_summary": R.executive_summary(classified),
            "key_insights": R.key_insights(weekday_table, dominant_share, correlations, day_correlations),
        },
        out,
    )


def full_analysis(spark: SparkSession, bars: DataFrame, pairs: DataFrame, out: str) -> DataFrame:
    """Every job over one set of accepted bars, sharing the day and session roll-ups.

    Returns one row per output table written, with its row count, as the run's manifest.
    """
    summary = _write_all({"dataset_summary": dataset_summary(bars), "session_bar_counts": session_bar_counts(bars)},
                         out)
    both = _stored(N.days_and_sessions(bars), f"{out}/rollups")
    days = analyze_days(D.classify_days(D.finished_days(both.where("whole_day = 1"))), f"{out}/days")
    ses = analyze_sessions(N.finished_sessions(both.where("whole_day = 0")), days.main, f"{out}/sessions")
    classified, sessions = days.main, ses.tables["sessions_full"]
    pats = analyze_patterns(classified, sessions, f"{out}/patterns")
    months = analyze_months(classified, f"{out}/months")
    comp = compare_contracts(classified, sessions, pairs, f"{out}/contracts")
    reports = report_tables(classified, sessions, ses.tables["session_day_correlations"],
                            ses.tables["session_correlations"], ses.tables["dominant_session_share"],
                            f"{out}/reports")
    everything = {**summary, "classify_days": days.main, **days.tables, "session_ohlcv": ses.main,
                  **{k: v for k, v in ses.tables.items() if k != "sessions_full"},
                  "rule_book": pats.main, **pats.tables, "monthly_ranking": months.main, **months.tables,
                  "contract_comparison": comp.main, **comp.tables, **reports}
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
             for name, df in everything.items()]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return _stored(manifest, f"{out}/manifest")
