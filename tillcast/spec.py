"""Column names and constants that shape every job.

A frozen spec keeps the table layout in one place so that feature building,
training and scoring always agree on names and order.
"""

from __future__ import annotations

from dataclasses import dataclass

# Default holidays: 25 December and 4 July of
# 2003, 2004 and 2005, compared with the order time at midnight.
DEFAULT_HOLIDAYS: tuple[str, ...] = (
    "2003-12-25",
    "2004-12-25",
    "2005-12-25",
    "2003-07-04",
    "2004-07-04",
    "2005-07-04",
)

# Descriptive columns that are profiled but never used as model features.
DROPPED_COLUMNS: tuple[str, ...] = (
    "SALES",
    "ORDERDATE",
    "CUSTOMERNAME",
    "STATUS",
    "PRODUCTLINE",
    "COUNTRY",
    "TERRITORY",
    "CONTACTLASTNAME",
    "CONTACTFIRSTNAME",
    "DEALSIZE",
    "ADDRESSLINE1",
    "ADDRESSLINE2",
    "CITY",
    "STATE",
    "POSTALCODE",
)


@dataclass(frozen=True)
class SalesSpec:
    """Names of the key columns plus the feature constants.

    Window sizes count rows, not days: a "7 day" mean is the mean of the
    current and six previous order lines of the same customer.
    """

    row_id: str = "row_id"
    key: str = "CUSTOMERNAME"
    date_text: str = "ORDERDATE"
    value: str = "SALES"
    order_ts: str = "order_ts"
    lags: tuple[int, ...] = (7, 30, 90)
    mean_window: int = 7
    std_window: int = 30
    growth_periods: tuple[int, ...] = (7, 30)
    holidays: tuple[str, ...] = DEFAULT_HOLIDAYS
    dropped: tuple[str, ...] = DROPPED_COLUMNS
    fill_forward: bool = True
    # Rows per ordered segment when customer sequences are split across tasks.
    segment_rows: int = 1_000_000

    @property
    def lookback(self) -> int:
        """Largest number of earlier rows any history feature reads."""
        return max([*self.lags, self.mean_window - 1, self.std_window - 1, *self.growth_periods])

    @property
    def lag_columns(self) -> list[str]:
        return [f"sales_lag_{n}" for n in self.lags]

    @property
    def history_columns(self) -> list[str]:
        return [
            *self.lag_columns,
            f"rolling_{self.mean_window}day_mean",
            f"rolling_{self.std_window}day_std",
            *[f"sales_{n}day_growth" for n in self.growth_periods],
        ]

    @property
    def customer_columns(self) -> list[str]:
        return [f"cust_{self.value}_{s}" for s in ("mean", "median", "max", "min", "std")]

    @property
    def calendar_columns(self) -> list[str]:
        return ["day_of_week", "day_of_month", "month", "quarter", "year", "is_weekend", "is_holiday"]

    @property
    def derived_columns(self) -> list[str]:
        """The 19 derived feature names, in model order."""
        return [*self.calendar_columns, *self.history_columns, *self.customer_columns]


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings; defaults are the single-model defaults."""

    num_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 32


@dataclass(frozen=True)
class GridSpec:
    """The tuning grid: every combination is one candidate."""

    num_trees: tuple[int, ...] = (50, 100, 200)
    max_depth: tuple[int, ...] = (3, 5, 7)
    learning_rate: tuple[float, ...] = (0.01, 0.1, 0.3)
    folds: int = 5
    seed: int = 42
