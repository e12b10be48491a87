"""Jobs of the attendance model: strata, fits, residuals, bootstrap and bias check."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULT_SETTINGS
from classpulse.functions.calendar import week_month
from classpulse.functions.quantiles import spread_median
from classpulse.operators import bias, bootstrap, effects, report
from classpulse.operators.model import CELL, REPLICATE, fit_poisson
from classpulse.plans.scoring import ADJUSTED, MONTH, ScoringRun
from classpulse.session import stored

COMPLETE = replace(DEFAULT_SETTINGS, complete_resamples=True)


def _run(spark: SparkSession, data_dir: str) -> ScoringRun:
    return ScoringRun(spark, data_dir)


def model_strata_job(run: ScoringRun) -> DataFrame:
    return run.strata.select(*MONTH, *CELL, "sessions", "head_count_total")


def model_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-cell strata of the modelled sessions: session count and head-count total."""
    return model_strata_job(_run(spark, data_dir))


def poisson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected head count of one session in every stratum, full-sample fit."""
    run = _run(spark, data_dir)
    return run.full_fit.expected(run.strata).select(*MONTH, *CELL, "expected")


def session_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus expected head count of every modelled session."""
    return _run(spark, data_dir).residuals.select("session_id", "head_count", "expected",
                                                  "residual")


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each modelled session is drawn in each of the 100 resamples."""
    return _run(spark, data_dir).weights


def complete_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resamples in which every month, room and time group occurs, so that each can be fitted."""
    return ScoringRun(spark, data_dir, settings=COMPLETE).weights


def bootstrap_poisson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected count of every stratum in every replicate's fit."""
    run = _run(spark, data_dir)
    return run.replicate_expected(run.bootstrap_fit, run.full_fit, run.strata, MONTH)


def single_replicate(spark: SparkSession, data_dir: str, replicate: int = 0) -> DataFrame:
    """Residual of every modelled session against one replicate's fit, drawn there or not."""
    run = _run(spark, data_dir)
    strata = run.strata.select(F.lit(replicate).alias(REPLICATE), *MONTH, *CELL)
    drawn = bootstrap.replicate_strata(run.draws, [*MONTH, *CELL]).where(F.col(REPLICATE) == replicate)
    fit = fit_poisson(stored(drawn, "replicate-strata"), MONTH, CELL, start=run.full_fit)
    expected = fit.expected(strata, fallback=run.full_fit)
    sessions = run.pruned.where(F.col("room_key").isNotNull())
    return sessions.join(expected.select(*MONTH, *CELL, "expected"), [*MONTH, *CELL]).select(
        "session_id", "branch_id", week_month("week").alias("month"), "week", "slot",
        "weekday_group", "classroom", "class_name", "class_type", "instructor", "head_count",
        (F.col("head_count") - F.col("expected")).alias("residual"))


def replicate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replicate, the months and cells that drew no sessions."""
    run = _run(spark, data_dir)
    return bootstrap.replicate_coverage(run.strata, run.bootstrap_strata,
                                        run.settings.replicates, MONTH, CELL)


def _full_detail(run: ScoringRun) -> DataFrame:
    return run.full_fit_report.where(F.col("type") == "classDetail")


def _full_residuals(run: ScoringRun) -> DataFrame:
    """What the bias check reads of the full-fit report, which it does several times."""
    return stored(run.full_fit_report.select("type", "class_name", "instructor", "mar"), "full-fit-residuals")


def positive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return bias.positive_ratio(_full_detail(run), run.settings.round_digits)


def instructors_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.instructors_per_class(_full_detail(_run(spark, data_dir)))


def biased_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return run.biased(_full_residuals(run))


def adjustment_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return run.gate(_full_residuals(run))


def _full_grouped(run: ScoringRun) -> DataFrame:
    return run.grouped(_full_residuals(run))


def adjustment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias group of every modelled session, from the full-fit bias check."""
    return _full_grouped(_run(spark, data_dir)).select("session_id", "adjustment_group")


def _adjusted(run: ScoringRun) -> tuple[DataFrame, DataFrame]:
    grouped = _full_grouped(run)
    strata, fit = run.adjusted_full(grouped)
    return grouped, fit.expected(strata)


def adjusted_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-sample fit with the bias group as a third factor, per stratum."""
    _, fitted = _adjusted(_run(spark, data_dir))
    return fitted.select(*MONTH, *CELL, "adjustment_group", "sessions", "expected")


def adjusted_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-fit weekly report rescored with the bias-group refit."""
    grouped, fitted = _adjusted(_run(spark, data_dir))
    expected = fitted.select(*ADJUSTED, *CELL, "expected")
    return report.weekly_report(grouped, expected, [*ADJUSTED, *CELL], bootstrap=False)


def full_fit_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly class and instructor report scored with one full-sample fit."""
    return _run(spark, data_dir).full_fit_report


def weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap scores at the three report grains, before the bias check."""
    return _run(spark, data_dir).weekly_scores


def _replicate_spread(run: ScoringRun) -> DataFrame:
    expected = run.replicate_expected(run.bootstrap_fit, run.full_fit, run.strata, MONTH)
    return report.replicate_spread(run.modelled, expected, [*MONTH, *CELL])


def residual_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """90% bootstrap interval of each report group's mean residual."""
    return _replicate_spread(_run(spark, data_dir)).drop("mar_range")


def residual_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean across replicates of each report group's residual spread."""
    return _replicate_spread(_run(spark, data_dir)).drop("mar_p05", "mar_p95")


def median_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median full-fit residual of all modelled sessions per week."""
    rows = _run(spark, data_dir).residuals
    totals = rows.groupBy("week").agg(F.count("*").alias("num_sessions"),
                                      F.sum("head_count").alias("total_attendance"))
    return spread_median(rows, ["week"], "residual", "mar").join(totals, "week")


def effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coefficient and mean Wald p-value of every model term over the replicates."""
    run = _run(spark, data_dir)
    return effects.effect_summary(run.bootstrap_fit, run.bootstrap_strata)


def weekly_chain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap scores of the whole chain per week: the report's week-only grain.

    One row per week with median attendance, the median residual pooled over all
    modelled sessions and replicates, its 90% interval across replicates, the mean
    residual spread, sessions and total attendance.
    """
    run = _run(spark, data_dir)
    expected = run.replicate_expected(run.bootstrap_fit, run.full_fit, run.strata, MONTH)
    rows = report.weekly_report(run.modelled, expected, [*MONTH, *CELL], bootstrap=True,
                                grains={"week": ["week"]})
    return rows.select("month", "week", "median_attendance", "mar", "mar_p05", "mar_p95",
                       "mar_range", "num_sessions", "total_attendance")
