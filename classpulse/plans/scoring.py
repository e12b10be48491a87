"""One scoring run: cleaned and pruned sessions, fits, bootstrap and reports.

``ScoringRun`` computes each stage once, on demand, and stores the stages that later ones
read several times (the modelled sessions, the bootstrap strata) as tables in the shared
checkpoint folder, which cuts their lineage and survives lost executors.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULT_SETTINGS, DEFAULT_WINDOW, RunWindow, ScoringSettings
from classpulse.operators import bias, bootstrap, cleaning, outliers, report, versions
from classpulse.operators.model import CELL, REPLICATE, FittedModel, fit_poisson, model_strata
from classpulse.operators.resamples import draw_complete
from classpulse.session import fresh_path, shared_root, stored
from classpulse.sources.readers import SessionTables, read_tables

log = logging.getLogger(__name__)

MODEL_COLUMNS = ["session_id", "branch_id", "week", "slot", "class_name", "class_type",
                 "instructor", "head_count", "month", "room_key", "hour_group",
                 "weekday_group"]
MONTH = ["month"]
ADJUSTED = ["month", "adjustment_group"]
TIME_FACTORS = ["month", "hour_group", "weekday_group"]


class ScoringRun:
    """The stages of scoring the sessions of ``data_dir`` for one run window."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 window: RunWindow = DEFAULT_WINDOW,
                 settings: ScoringSettings = DEFAULT_SETTINGS,
                 tables: SessionTables | None = None):
        self.spark, self.window, self.settings = spark, window, settings
        self.tables: SessionTables = tables or read_tables(spark, data_dir)
        shared_root(spark)

    # Cleaning and pruning --------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        t = self.tables
        counted = versions.current_sessions(
            t.sessions, cleaning.is_counted() & cleaning.in_window(self.window))
        rows = cleaning.clean_sessions(counted, t.catalog, t.rules, t.holidays, self.window)
        return stored(rows, "clean-sessions")

    @cached_property
    def voted_out(self) -> DataFrame:
        """Classes removed by the outlier vote, kept as a table beside the checkpoints."""
        s = self.settings
        return self.listed("voted-out-classes", outliers.voted_out_classes(
            self.clean, s.tail_share, s.band_lower, s.band_upper, s.min_votes, s.round_digits))

    def listed(self, name: str, names: DataFrame) -> DataFrame:
        """Store a list of classes and log where it can be looked up."""
        path = fresh_path(self.spark, name)
        log.warning("%s: see %s", name, path)
        return stored(names, name, path)

    @cached_property
    def pruned(self) -> DataFrame:
        return outliers.prune_rare_outliers(self.clean, self.voted_out)

    @cached_property
    def modelled(self) -> DataFrame:
        """Pruned sessions that can be fitted: those with a room key."""
        return stored(self.pruned.where(F.col("room_key").isNotNull()).select(*MODEL_COLUMNS),
                      "modelled-sessions")

    # Full-sample fit --------------------------------------------------------------
    @cached_property
    def strata(self) -> DataFrame:
        return model_strata(self.modelled, MONTH, CELL)

    @cached_property
    def full_fit(self) -> FittedModel:
        s = self.settings
        return fit_poisson(self.strata, MONTH, CELL, tolerance=s.tolerance,
                           max_passes=s.max_passes)

    @cached_property
    def residuals(self) -> DataFrame:
        """Modelled sessions with the full-fit ``expected`` and ``residual``."""
        expected = self.full_fit.expected(self.strata).select(*MONTH, *CELL, "expected")
        return (self.modelled.join(expected, [*MONTH, *CELL], "left")
                .withColumn("residual", F.col("head_count") - F.col("expected")))

    @cached_property
    def full_fit_report(self) -> DataFrame:
        expected = self.full_fit.expected(self.strata).select(*MONTH, *CELL, "expected")
        return report.weekly_report(self.modelled, expected, [*MONTH, *CELL], bootstrap=False)

    # Bootstrap ----------------------------------------------------------------------
    @cached_property
    def draws(self) -> DataFrame:
        """How often each modelled session is drawn in every replicate, beside what strata need."""
        s, carry = self.settings, ["class_name", "head_count", *MONTH, *CELL]
        if s.complete_resamples:
            drawn = draw_complete(self.modelled, TIME_FACTORS, "room_key", s.replicates, s.seed)
            drawn = self.modelled.select("session_id", *carry).join(drawn, "session_id")
        else:
            drawn = bootstrap.draw_sessions(self.modelled, s.replicates, s.seed, carry=carry)
        return stored(drawn, "draws")

    @cached_property
    def weights(self) -> DataFrame:
        drawn = self.draws.select("session_id", "draws")
        return bootstrap.weighted_rows(drawn).select(REPLICATE, "session_id", "weight")

    @cached_property
    def bootstrap_strata(self) -> DataFrame:
        """Weighted strata of every replicate: each session counts as often as it was drawn."""
        return stored(bootstrap.replicate_strata(self.draws, [*MONTH, *CELL]), "bootstrap-strata")

    @cached_property
    def bootstrap_fit(self) -> FittedModel:
        s = self.settings
        return fit_poisson(self.bootstrap_strata, MONTH, CELL, start=self.full_fit,
                           tolerance=s.tolerance, max_passes=s.max_passes)

    def replicate_expected(self, model: FittedModel, start: FittedModel,
                           strata: DataFrame, factors: list[str]) -> DataFrame:
        """Expected count of every stratum in every replicate."""
        reps = F.explode(F.sequence(F.lit(0), F.lit(self.settings.replicates - 1)))
        grid = strata.select(*factors, *CELL).select(reps.alias(REPLICATE), *factors, *CELL)
        expected = model.expected(grid, fallback=start)
        return stored(expected.select(REPLICATE, *factors, *CELL, "expected"), "expected-counts")

    @cached_property
    def weekly_scores(self) -> DataFrame:
        """Bootstrap report of the three grains, before any bias check."""
        expected = self.replicate_expected(self.bootstrap_fit, self.full_fit, self.strata, MONTH)
        rows = report.weekly_report(self.modelled, expected, [*MONTH, *CELL], bootstrap=True)
        return stored(rows, "weekly-scores")

    # Bias check and refit ----------------------------------------------------------
    def biased(self, scored_report: DataFrame) -> DataFrame:
        s = self.settings
        detail = scored_report.where(F.col("type") == "classDetail")
        return bias.biased_classes(detail, s.bias_low, s.bias_high, s.round_digits)

    def gate(self, scored_report: DataFrame) -> DataFrame:
        detail = scored_report.where(F.col("type") == "classDetail")
        return bias.adjustment_gate(detail, self.biased(scored_report), self.settings.gate_share)

    def grouped(self, scored_report: DataFrame) -> DataFrame:
        """Modelled sessions with their bias group; the biased list is one row per class."""
        labels = self.listed("biased-classes", self.biased(scored_report))
        return stored(bias.adjustment_groups(self.modelled, labels), "grouped-sessions")

    def adjusted_full(self, grouped: DataFrame) -> tuple[DataFrame, FittedModel]:
        s = self.settings
        strata = model_strata(grouped, ADJUSTED, CELL)
        return strata, fit_poisson(strata, ADJUSTED, CELL, tolerance=s.tolerance,
                                   max_passes=s.max_passes)

    def adjusted_bootstrap_report(self, grouped: DataFrame) -> DataFrame:
        s = self.settings
        strata, full = self.adjusted_full(grouped)
        # A class has one bias group, and classes are few beside the draws.
        groups = stored(grouped.select(F.col("class_name").alias("_class"), "adjustment_group").distinct(),
                        "class-groups")
        drawn = self.draws.join(groups, F.col("class_name").eqNullSafe(F.col("_class")))
        rep_strata = stored(bootstrap.replicate_strata(drawn, [*ADJUSTED, *CELL]), "adjusted-strata")
        fit = fit_poisson(rep_strata, ADJUSTED, CELL, start=full, tolerance=s.tolerance,
                          max_passes=s.max_passes)
        expected = self.replicate_expected(fit, full, strata, ADJUSTED)
        return report.weekly_report(grouped, expected, [*ADJUSTED, *CELL], bootstrap=True)

    @cached_property
    def performance_report(self) -> DataFrame:
        """The bootstrap report, rescored once with the bias factor if the gate opens."""
        scores = self.weekly_scores
        refit = self.gate(scores).collect()[0]["refit"]
        log.warning("bias gate %s", "open: refitting with the bias group" if refit else "closed")
        if not refit:
            return scores
        return stored(self.adjusted_bootstrap_report(self.grouped(scores)), "adjusted-scores")
