"""The range of monthly periods covered by a run."""

from dataclasses import dataclass
from datetime import date

MONTHS_PER_YEAR = 12


@dataclass(frozen=True)
class Timeline:
    """A history of ``months`` monthly periods. Period 0 is the month that starts at ``origin``.

    Backtests and blends use the last ``backtest_months`` periods of the history.
    """

    origin: date = date(2013, 1, 1)
    months: int = 34
    backtest_months: int = 7

    def __post_init__(self) -> None:
        if self.origin.day != 1:
            raise ValueError(
                f"the origin must be the first day of a month, not {self.origin}"
            )
        if self.months < 1:
            raise ValueError("the history must cover at least one month")

    @property
    def history(self) -> range:
        """The periods with observed sales."""
        return range(self.months)

    @property
    def backtest(self) -> range:
        """The historical periods to backtest, each forecast from the periods before it."""
        return range(max(self.months - self.backtest_months, 1), self.months)

    @property
    def last(self) -> int:
        """The latest observed period."""
        return self.months - 1

    @property
    def next(self) -> int:
        """The period to forecast."""
        return self.months


DEFAULT_TIMELINE = Timeline()
