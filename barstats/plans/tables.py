"""Named queries over a folder of tables, each a function of (spark, data_dir).

``data_dir`` holds the input tables as Parquet (``bar_history``, ``bar_files``,
``forecast_requests``, ``contract_pairs``). Each function reads what it needs and returns a
DataFrame; building one may already run jobs that validate contracts or write tables. Queries over bars start from the accepted, enriched
bars of ``bar_history``; rejected contracts appear only in the validation queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.operators import contracts as C
from barstats.operators import daily as D
from barstats.operators import patterns as P
from barstats.operators import monthly as M
from barstats.operators import leadlag as L
from barstats.operators import quality as V
from barstats.operators import reports as R
from barstats.operators import sessions as N
from barstats.operators import ticks as T
from barstats.operators import walkforward as W
from barstats.plans import deliveries
from barstats.plans import jobs as J
from barstats.plans.ingest import Ingested, accepted_bars, ingest_history, ingest_lines, store_ingested
from barstats.sources.bars import (
    parse_bar_lines,
    read_bar_history,
    read_bar_lines,
    read_contract_pairs,
    read_forecast_requests,
    read_tick_sizes,
    table_path,
)
from barstats.sources.scratch import checkpoint_dir, scratch_dir
from barstats.sources.store import merge_into_store, read_bar_store


# ---- shared inputs ---------------------------------------------------------------

def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_history(spark, table_path(data_dir, "bar_history"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, enriched bars of ``bar_history``."""
    return accepted_bars(raw_bars(spark, data_dir))


def days(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_ohlcv(bars(spark, data_dir))


def shared(df: DataFrame) -> DataFrame:
    """Materialize a small roll-up that several branches of one query read.

    Without it each branch would scan and shuffle the bars again. ``checkpoint`` writes
    the rows to the session's ``spark.checkpoint.dir`` (shared storage on a cluster) and
    cuts the lineage, so a lost executor does not send the query back to the bars.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rollups(spark: SparkSession, data_dir: str):
    """Classified days and the session roll-up from one pass over the accepted bars."""
    both = shared(N.days_and_sessions(bars(spark, data_dir)))
    return (D.classify_days(D.finished_days(both.where("whole_day = 1"))),
            N.finished_sessions(both.where("whole_day = 0")))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.classify_days(days(spark, data_dir))


def sessions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.session_rollup(bars(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_contract_pairs(spark, table_path(data_dir, "contract_pairs"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_forecast_requests(spark, table_path(data_dir, "forecast_requests"))


def tick_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tick_sizes(spark, table_path(data_dir, "tick_sizes"))


# ---- sources, validation and enrichment --------------------------------------------

def parse_bar_files(spark, data_dir):
    return parse_bar_lines(read_bar_lines(spark, table_path(data_dir, "bar_files")))


def ingest_bar_history(spark, data_dir):
    """Store the accepted bars, with findings and summaries beside them; the store's rows."""
    return _stored(ingest_history(raw_bars(spark, data_dir), to_store=True))


def ingest_bar_files(spark, data_dir):
    """As ``ingest_bar_history``, for raw export lines."""
    return _stored(ingest_lines(read_bar_lines(spark, table_path(data_dir, "bar_files")), to_store=True))


def _stored(ing: Ingested) -> DataFrame:
    spark = ing.bars.sparkSession
    root = scratch_dir(spark, "ingest")
    store_ingested(ing, f"{root}/bars", f"{root}/findings", f"{root}/summary")
    return read_bar_store(spark, f"{root}/bars")


def validation_findings(spark, data_dir):
    """Why contracts of both bar tables were rejected or warned about; also written as a table."""
    found = [
        ing.findings.select(F.lit(source).alias("source"), "*")
        for source, ing in (("bar_history", ingest_history(raw_bars(spark, data_dir))),
                            ("bar_files", ingest_lines(read_bar_lines(spark, table_path(data_dir, "bar_files")))))
    ]
    path = scratch_dir(spark, "findings")
    found[0].unionByName(found[1]).write.parquet(path)
    return spark.read.parquet(path)


def enrich_bars(spark, data_dir):
    return bars(spark, data_dir)


def contract_acceptance(spark, data_dir):
    return V.contract_acceptance(raw_bars(spark, data_dir))


def check_nulls(spark, data_dir):
    return V.check_nulls(V.value_profile(raw_bars(spark, data_dir)))


def check_price_bounds(spark, data_dir):
    return V.check_price_bounds(V.value_profile(raw_bars(spark, data_dir)))


def check_volume(spark, data_dir):
    return V.check_volume(V.value_profile(raw_bars(spark, data_dir)))


def check_high_low(spark, data_dir):
    return V.check_high_low(V.value_profile(raw_bars(spark, data_dir)))


def check_containment(spark, data_dir):
    return V.check_containment(V.value_profile(raw_bars(spark, data_dir)))


def check_duplicates(spark, data_dir):
    return V.check_duplicates(V.time_profile(raw_bars(spark, data_dir)))


def check_gaps(spark, data_dir):
    return V.check_gaps(V.time_profile(raw_bars(spark, data_dir)))


def dataset_summary(spark, data_dir):
    return V.dataset_summary(bars(spark, data_dir))


def approx_dataset_summary(spark, data_dir):
    return V.approx_dataset_summary(bars(spark, data_dir))


def session_bar_counts(spark, data_dir):
    return V.session_bar_counts(bars(spark, data_dir))


# ---- days --------------------------------------------------------------------------

def daily_ohlcv(spark, data_dir):
    return days(spark, data_dir)


def metric_thresholds(spark, data_dir):
    return D.metric_thresholds(shared(days(spark, data_dir)))


def approx_metric_thresholds(spark, data_dir):
    return D.approx_metric_thresholds(shared(days(spark, data_dir)))


def classify_days(spark, data_dir):
    return classified(spark, data_dir)


def weekday_class_table(spark, data_dir):
    return D.weekday_class_table(classified(spark, data_dir))


def class_streaks(spark, data_dir):
    return D.class_streaks(classified(spark, data_dir))


def class_distribution(spark, data_dir):
    return D.class_distribution(classified(spark, data_dir))


def top_days(spark, data_dir):
    return D.top_days(classified(spark, data_dir))


def bar_range_by_class_session(spark, data_dir):
    cl, s = rollups(spark, data_dir)
    return D.bar_range_by_class_session(s, cl)


# ---- sessions ----------------------------------------------------------------------

def session_ohlcv(spark, data_dir):
    return N.session_ohlcv(bars(spark, data_dir))


def session_range_share(spark, data_dir):
    return N.session_range_share(sessions_full(spark, data_dir))


def session_distribution(spark, data_dir):
    s = shared(sessions_full(spark, data_dir))
    return N.session_distribution(N.session_range_share(s), s)


def dominant_session(spark, data_dir):
    return N.dominant_session(sessions_full(spark, data_dir))


def dominant_session_share(spark, data_dir):
    return N.dominant_session_share(N.dominant_session(sessions_full(spark, data_dir)))


def session_range_by_class(spark, data_dir):
    cl, s = rollups(spark, data_dir)
    return N.session_range_by_class(s, cl)


def session_range_pivot(spark, data_dir):
    return N.session_range_pivot(sessions_full(spark, data_dir))


def session_correlations(spark, data_dir):
    s = shared(sessions_full(spark, data_dir))
    return N.session_correlations(N.session_range_pivot(s), s)


def session_day_correlations(spark, data_dir):
    return N.session_day_correlations(N.session_range_share(sessions_full(spark, data_dir)))


def session_open_gaps(spark, data_dir):
    return N.session_open_gaps(sessions_full(spark, data_dir))


def session_regression(spark, data_dir):
    return N.session_regression(N.session_range_pivot(shared(sessions_full(spark, data_dir))))


# ---- patterns, rules, forecasts ----------------------------------------------------

def weekday_probabilities(spark, data_dir):
    return P.weekday_probabilities(classified(spark, data_dir))


def session_follow_through(spark, data_dir):
    return P.session_follow_through(N.session_range_pivot(shared(sessions_full(spark, data_dir))))


def session_follow_through_all_days(spark, data_dir):
    return P.session_follow_through(N.session_range_pivot(shared(sessions_full(spark, data_dir))), baseline="all_days")


def post_streak_probabilities(spark, data_dir):
    return P.post_streak_probabilities(shared(classified(spark, data_dir)))


def class_transitions(spark, data_dir):
    return P.class_transitions(classified(spark, data_dir))


def rule_book(spark, data_dir):
    cl, s = rollups(spark, data_dir)
    pivot = N.session_range_pivot(s)
    return P.rule_book(P.weekday_probabilities(cl), P.session_follow_through(pivot),
                       P.post_streak_probabilities(cl))


def forecast_contexts(spark, data_dir):
    cl, s = rollups(spark, data_dir)
    pivot = N.session_range_pivot(s)
    return P.forecast(requests(spark, data_dir), P.weekday_probabilities(cl), P.session_follow_through(pivot),
                      P.post_streak_probabilities(cl), cl)


# ---- months ------------------------------------------------------------------------

def monthly_stats(spark, data_dir):
    return M.monthly_stats(classified(spark, data_dir))


def monthly_ranking(spark, data_dir):
    return M.monthly_ranking(M.monthly_stats(classified(spark, data_dir)))


def monthly_trend(spark, data_dir):
    return M.monthly_trend(M.monthly_stats(classified(spark, data_dir)))


def monthly_extremes(spark, data_dir):
    return M.monthly_extremes(M.monthly_stats(classified(spark, data_dir)))


def monthly_variability(spark, data_dir):
    return M.monthly_variability(M.monthly_stats(classified(spark, data_dir)))


def monthly_evolution(spark, data_dir):
    m = M.monthly_stats(shared(classified(spark, data_dir)))
    return M.monthly_evolution(m, M.monthly_trend(m))


def monthly_session_shares(spark, data_dir):
    return M.monthly_session_shares(sessions_full(spark, data_dir))


# ---- contracts ---------------------------------------------------------------------

def contract_metrics(spark, data_dir):
    return C.contract_metrics(classified(spark, data_dir))


def contract_session_activity(spark, data_dir):
    return C.contract_session_activity(sessions_full(spark, data_dir))


def contract_ratios(spark, data_dir):
    return C.contract_ratios(C.contract_metrics(shared(classified(spark, data_dir))), pairs(spark, data_dir))


def contract_correlation(spark, data_dir):
    return C.contract_correlation(shared(classified(spark, data_dir)), pairs(spark, data_dir))


def contract_overlay(spark, data_dir):
    return C.contract_overlay(shared(classified(spark, data_dir)), pairs(spark, data_dir))


def contract_picks(spark, data_dir):
    return C.contract_picks(C.contract_metrics(classified(spark, data_dir)))


def all_pairs_correlation(spark, data_dir):
    return C.all_pairs_correlation(shared(classified(spark, data_dir)))


# ---- report tables -----------------------------------------------------------------

def weekday_session_matrix(spark, data_dir):
    return R.weekday_session_matrix(sessions_full(spark, data_dir))


def range_histogram(spark, data_dir):
    return R.range_histogram(classified(spark, data_dir))


def range_markers(spark, data_dir):
    return R.range_markers(classified(spark, data_dir))


def class_timeline(spark, data_dir):
    return R.class_timeline(classified(spark, data_dir))


def weekday_class_counts(spark, data_dir):
    return R.weekday_class_counts(shared(classified(spark, data_dir)))


def executive_summary(spark, data_dir):
    return R.executive_summary(classified(spark, data_dir))


def key_insights(spark, data_dir):
    cl, s = rollups(spark, data_dir)
    return R.key_insights(
        D.weekday_class_table(cl),
        N.dominant_session_share(N.dominant_session(s)),
        N.session_correlations(N.session_range_pivot(s), s),
        N.session_day_correlations(N.session_range_share(s)),
    )


# ---- ticks and hours ---------------------------------------------------------------

def volume_profile(spark, data_dir):
    return T.volume_profile(bars(spark, data_dir), tick_sizes(spark, data_dir))


def price_gaps(spark, data_dir):
    return T.price_gaps(bars(spark, data_dir), tick_sizes(spark, data_dir))


def pair_lead_lag(spark, data_dir):
    return L.pair_lead_lag(shared(L.hourly_moves(bars(spark, data_dir))), pairs(spark, data_dir))


# ---- walk-forward ------------------------------------------------------------------

def walk_forward_classes(spark, data_dir):
    return W.walk_forward_classes(days(spark, data_dir))


def forecast_backtest(spark, data_dir):
    return W.forecast_backtest(W.walk_forward_classes(days(spark, data_dir)))


def rule_book_backtest(spark, data_dir):
    return W.rule_book_backtest(W.walk_forward_classes(days(spark, data_dir)))


def next_day_class_model(spark, data_dir):
    from barstats.operators.model import next_day_class_model as fit_and_score

    cl, s = rollups(spark, data_dir)
    return fit_and_score(cl, N.session_range_pivot(s))



# ---- whole jobs over a bar store -----------------------------------------------------

# Each takes an optional list of contracts to analyse; without one, all accepted ones are.

def _history_store(spark: SparkSession, data_dir: str, work: str, contracts: list[str] | None) -> DataFrame:
    """Ingest ``bar_history`` into a new store under ``work`` and read the contracts asked for."""
    ing = ingest_history(raw_bars(spark, data_dir))
    store_ingested(ing, store=f"{work}/store", findings=f"{work}/findings")
    return read_bar_store(spark, f"{work}/store", contracts)


def analyze_days(spark, data_dir, contracts=None):
    work = scratch_dir(spark, "analyze-days")
    b = _history_store(spark, data_dir, work, contracts)
    return J.analyze_days(D.classify_days(D.daily_ohlcv(b)), f"{work}/out").main


def analyze_sessions(spark, data_dir, contracts=None):
    work = scratch_dir(spark, "analyze-sessions")
    days, sessions = deliveries.days_and_sessions(_history_store(spark, data_dir, work, contracts), f"{work}/rollups")
    return J.analyze_sessions(sessions, days, f"{work}/out").main


def analyze_patterns(spark, data_dir, contracts=None):
    work = scratch_dir(spark, "analyze-patterns")
    days, sessions = deliveries.days_and_sessions(_history_store(spark, data_dir, work, contracts), f"{work}/rollups")
    return J.analyze_patterns(days, sessions, f"{work}/out").main


def analyze_months(spark, data_dir, contracts=None):
    work = scratch_dir(spark, "analyze-months")
    b = _history_store(spark, data_dir, work, contracts)
    return J.analyze_months(D.classify_days(D.daily_ohlcv(b)), f"{work}/out").main


def compare_contracts(spark, data_dir, contracts=None):
    work = scratch_dir(spark, "compare-contracts")
    days, sessions = deliveries.days_and_sessions(_history_store(spark, data_dir, work, contracts), f"{work}/rollups")
    return J.compare_contracts(days, sessions, pairs(spark, data_dir), f"{work}/out").main


def merge_bar_store(spark, data_dir):
    """History into an empty store, then the landed export files merged contract by contract."""
    work = scratch_dir(spark, "merge-store")
    store = f"{work}/store"
    store_ingested(ingest_history(raw_bars(spark, data_dir)), store=store)
    merge_into_store(store, ingest_lines(read_bar_lines(spark, table_path(data_dir, "bar_files"))).bars)
    return read_bar_store(spark, store)


def report_requested_contracts(spark, data_dir):
    """Report on every contract that the pairs name, from a store of the accepted bars."""
    work = scratch_dir(spark, "report-requested")
    store_ingested(ingest_history(raw_bars(spark, data_dir)), store=f"{work}/store")
    named = pairs(spark, data_dir).select(F.explode(F.array("contract_a", "contract_b")).alias("contract"))
    return deliveries.report_requested(spark, f"{work}/store", named, f"{work}/out")


def report_export_files(spark, data_dir):
    """From landed export files to an overview row per file, with every table behind it written."""
    work = scratch_dir(spark, "report-files")
    return deliveries.report_files(read_bar_lines(spark, table_path(data_dir, "bar_files")), f"{work}/store", f"{work}/out")


def salvage_contracts(spark, data_dir):
    """The bad bars of all contracts with their faults; all others are stored for analysis."""
    work = scratch_dir(spark, "salvage")
    return deliveries.salvage(raw_bars(spark, data_dir), f"{work}/store", f"{work}/quarantine")


def full_analysis(spark, data_dir):
    """Both sources into one store, then every job; returns the manifest of tables written."""
    work = scratch_dir(spark, "full-analysis")
    store = f"{work}/store"
    store_ingested(ingest_history(raw_bars(spark, data_dir)), store=store)
    merge_into_store(store, ingest_lines(read_bar_lines(spark, table_path(data_dir, "bar_files"))).bars)
    return J.full_analysis(spark, read_bar_store(spark, store), pairs(spark, data_dir), f"{work}/out")
