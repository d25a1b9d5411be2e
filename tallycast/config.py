"""Configuration for a forecast run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.periods import FISCAL_OFFSET_MONTHS, Frequency

# Default overrides as (feature, period, value): the pandemic flag belongs in February 2020.
DEFAULT_CORRECTIONS = (
    ("Covid", date(2020, 2, 1), 1.0),
    ("Covid", date(2020, 3, 1), 0.0),
)


@dataclass(frozen=True)
class ForecastConfig:
    """Target, model and backtest settings for a forecast run.

    Attributes:
        frequency: Periods per year: 4, 12 or 52.
        source_frequency: Frequency of the input; only monthly-to-quarterly resampling is supported.
            Defaults to weekly for a weekly run and to monthly otherwise.
        max_horizon: Number of periods to forecast from each origin.
        target: The feature to forecast.
        domain: The business area whose observations are used.
        event_marker: Features whose name contains this are planned events, not covariates.
        corrections: Value overrides applied to every series, as (feature, period, value).
        fill_value: Value used to impute missing target and covariate values.
        screen_target_only: Use only the target when checking whether a series sums to zero.
        feature_lags: Number of lags of each feature used as regression inputs.
        event_leads: Number of periods after the forecast period whose events are regression inputs.
        rolling_window: Window size of the rolling average.
        backtest_origins: Number of most recent origins to forecast from; historical origins provide
            the backtest errors.
        validation_window: Maximum number of periods used to select a series' best method and
            ensemble weights; the same number is held out for testing. Capped per series at one year
            and at a fifth of its length. Both windows must fit within the backtest.
        coverages: Coverage levels of the prediction intervals.
        min_errors: Minimum number of observed errors required to produce an interval.
        fiscal_offset: Months by which the fiscal year runs ahead of the calendar year.
        hierarchy: The dimensions in a series id, and the levels that are reconciled.
    """

    frequency: Frequency = Frequency.MONTHLY
    source_frequency: Frequency | None = None
    max_horizon: int = 12
    target: str = "Sell-Thru"
    domain: str = "devices"
    event_marker: str = "Launch"
    corrections: tuple[tuple[str, date, float], ...] = DEFAULT_CORRECTIONS
    fill_value: float = 0.0
    screen_target_only: bool = False
    feature_lags: int = 12
    event_leads: int = 6
    rolling_window: int = 3
    backtest_origins: int = 25
    validation_window: int = 12
    coverages: tuple[float, ...] = (0.8, 0.95)
    min_errors: int = 4
    fiscal_offset: int = FISCAL_OFFSET_MONTHS
    hierarchy: Hierarchy = STANDARD_HIERARCHY

    def __post_init__(self) -> None:
        object.__setattr__(self, "frequency", Frequency(self.frequency))
        months_to_quarters = (Frequency.MONTHLY, Frequency.QUARTERLY)
        conversion = (self.input_frequency, self.frequency)
        if self.input_frequency != self.frequency and conversion != months_to_quarters:
            raise ValueError(
                "only monthly input can be forecast at another, quarterly, frequency"
            )
        count_fields = (
            "max_horizon",
            "feature_lags",
            "rolling_window",
            "backtest_origins",
            "min_errors",
        )
        for name in (*count_fields, "event_leads"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if (
            not 0
            <= 2 * min(self.validation_window, self.frequency)
            < self.backtest_origins
        ):
            raise ValueError(
                "backtest_origins must be more than twice the validation_window"
            )
        if not self.coverages or not all(0 < level < 1 for level in self.coverages):
            raise ValueError("coverages must lie between 0 and 1")

    @property
    def input_frequency(self) -> Frequency:
        return Frequency(
            self.source_frequency or max(self.frequency, Frequency.MONTHLY)
        )
