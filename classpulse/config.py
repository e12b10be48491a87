"""Run parameters and model settings, with the defaults the scoring job uses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from fractions import Fraction


@dataclass(frozen=True)
class RunWindow:
    """The look-back window of a scoring run.

    ``end`` is the run date at 23:59:59 and ``start`` lies ``7 x weeks`` days
    before it; sessions must lie strictly inside.
    """

    run_date: date
    weeks: int = 14

    @classmethod
    def parse(cls, run_date: str | date, weeks: int = 14) -> "RunWindow":
        if isinstance(run_date, str):
            text = run_date.replace("-", "")
            run_date = date(int(text[0:4]), int(text[4:6]), int(text[6:8]))
        return cls(run_date, weeks)

    @property
    def end(self) -> datetime:
        return datetime.combine(self.run_date, time(23, 59, 59))

    @property
    def start(self) -> datetime:
        return self.end - timedelta(days=7 * self.weeks)

    @property
    def week_key(self) -> str:
        """The run date's report week: calendar year, then two-digit ISO week."""
        return f"{self.run_date.year:04d}{self.run_date.isocalendar()[1]:02d}"


@dataclass(frozen=True)
class ScoringSettings:
    """Thresholds of the outlier vote, the bootstrap, the fit and the bias gate.

    Shares that decide a comparison are kept as fractions so that the tests are
    made in integers, never on summed floats.
    """

    tail_share: Fraction = Fraction(95, 100)
    band_lower: float = 0.1
    band_upper: float = 0.9
    min_votes: int = 3
    replicates: int = 100
    seed: int = 7919
    bias_low: Fraction = Fraction(1, 10)
    bias_high: Fraction = Fraction(9, 10)
    gate_share: Fraction = Fraction(1, 10)
    tolerance: float = 1e-8
    max_passes: int = 60
    round_digits: int = 9
    # Whether resamples must hold every room, month and time group.
    complete_resamples: bool = False


# The example run the stored reports are built for: the run date and window length.
DEFAULT_WINDOW = RunWindow(date(2027, 1, 10), 14)
DEFAULT_SETTINGS = ScoringSettings()
