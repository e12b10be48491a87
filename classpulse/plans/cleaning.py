"""Jobs of the cleaning and outlier-vote steps of a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULT_SETTINGS, DEFAULT_WINDOW, RunWindow, ScoringSettings
from classpulse.operators import cleaning, outliers, versions
from classpulse.plans.inputs import current, tables
from classpulse.plans.scoring import ScoringRun


def excluded_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.excluded_classes(tables(spark, data_dir).catalog)


def active_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.active_cleaning_rules(tables(spark, data_dir).rules)


def trailing_window(spark: SparkSession, data_dir: str,
                    window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    return cleaning.trailing_window(current(spark, data_dir), window).select("session_id")


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.live_sessions(current(spark, data_dir)).select("session_id")


def drop_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    live = cleaning.live_sessions(current(spark, data_dir))
    return cleaning.drop_missing_counts(live).select("session_id", "head_count")


def drop_closed_day_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sessions with a zero count on a weekend day or a holiday."""
    t = tables(spark, data_dir)
    live = cleaning.live_sessions(versions.current_sessions(t.sessions))
    live = live.where(F.col("start_time").isNotNull())
    flagged = cleaning.with_business_day(live, t.holidays)
    return (flagged.where(cleaning.closed_day_zeros(flagged))
            .select("session_id", F.to_date("start_time").alias("start_date")))


def keyword_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session, rule) pairs where a keyword rule matches a live session."""
    t = tables(spark, data_dir)
    live = cleaning.live_sessions(versions.current_sessions(t.sessions))
    return cleaning.keyword_matches(live, cleaning.active_cleaning_rules(t.rules, warn=False))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    live = cleaning.live_sessions(current(spark, data_dir))
    rows = cleaning.with_schedule_columns(cleaning.drop_missing_counts(live))
    return cleaning.complete_cases(rows).select("session_id")


def exclude_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    live = cleaning.live_sessions(versions.current_sessions(t.sessions))
    return (cleaning.exclude_classes(live, cleaning.excluded_classes(t.catalog))
            .select("session_id", "class_name"))


def cleaned(spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    t = tables(spark, data_dir)
    return cleaning.clean_sessions(versions.current_sessions(t.sessions), t.catalog,
                                   t.rules, t.holidays, window)


def clean_sessions(spark: SparkSession, data_dir: str,
                   window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Sessions of the window that survive every cleaning rule."""
    return cleaned(spark, data_dir, window)


def checkpointed_clean(spark: SparkSession, data_dir: str,
                       window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Cleaned sessions written once to the checkpoint folder, for jobs that read them
    several times (the vote reads them for frequencies, bands and tail medians)."""
    return ScoringRun(spark, data_dir, window).clean


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.class_frequency(checkpointed_clean(spark, data_dir)).drop("_total")


def _tail(clean: DataFrame, settings: ScoringSettings) -> DataFrame:
    return outliers.long_tail_classes(outliers.class_frequency(clean), settings.tail_share)


def long_tail_classes(spark: SparkSession, data_dir: str,
                      settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _tail(checkpointed_clean(spark, data_dir), settings)


def tail_sessions(spark: SparkSession, data_dir: str,
                  settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    clean = checkpointed_clean(spark, data_dir)
    return outliers.tail_sessions(clean, _tail(clean, settings)).select("session_id", "class_name")


def quantile_bands(spark: SparkSession, data_dir: str,
                   settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return outliers.quantile_bands(checkpointed_clean(spark, data_dir), settings.band_lower,
                                   settings.band_upper)


def _medians(clean: DataFrame, settings: ScoringSettings) -> DataFrame:
    bands = outliers.quantile_bands(clean, settings.band_lower, settings.band_upper)
    return outliers.tail_medians(clean, _tail(clean, settings), bands)


def tail_medians(spark: SparkSession, data_dir: str,
                 settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _medians(checkpointed_clean(spark, data_dir), settings)


def outlier_candidates(spark: SparkSession, data_dir: str,
                       settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return outliers.outlier_candidates(_medians(checkpointed_clean(spark, data_dir), settings),
                                       settings.round_digits)


def outlier_vote(spark: SparkSession, data_dir: str,
                 settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    clean = checkpointed_clean(spark, data_dir)
    return outliers.voted_out_classes(clean, settings.tail_share, settings.band_lower,
                                      settings.band_upper, settings.min_votes,
                                      settings.round_digits)


def prune_rare_outliers(spark: SparkSession, data_dir: str,
                        window: RunWindow = DEFAULT_WINDOW,
                        settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned sessions with every session of the voted-out rare classes removed.

    The removed class names are logged.
    """
    return ScoringRun(spark, data_dir, window, settings).pruned
