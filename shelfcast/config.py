"""Configuration of the cleaning rules, splits and model searches.

The defaults are the settings the forecasting pipeline was run with. Every job
takes a config object, so a team can change thresholds without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SEED = 42


@dataclass(frozen=True)
class LogSalesFilter:
    """Keep a row when ``ln(1 + Sales)`` meets any of the bounds.

    Every entry's ``max`` and ``min`` are OR-ed together, so an entry with both
    is not an interval. Null sales never pass.
    """

    enabled: bool = True
    keep_ranges: tuple[dict, ...] = ({"max": 2}, {"min": 6})


@dataclass(frozen=True)
class CustomersFilter:
    """Keep rows whose ``Customers`` is strictly below ``max_customers``; nulls go."""

    enabled: bool = True
    max_customers: int = 7000


@dataclass(frozen=True)
class SalesReplacement:
    """Replace ``Sales`` strictly above ``threshold`` by ``replace_with`` (not a clip)."""

    enabled: bool = True
    threshold: int = 40000
    replace_with: int = 0


@dataclass(frozen=True)
class CleaningConfig:
    log_sales_filter: LogSalesFilter = field(default_factory=LogSalesFilter)
    customers_filter: CustomersFilter = field(default_factory=CustomersFilter)
    sales_replacement: SalesReplacement = field(default_factory=SalesReplacement)


# Search space of the boosted-tree regressor, as configured for the random search.
BOOSTED_SEARCH_SPACE: dict[str, list] = {
    "n_estimators": [200, 300, 400],
    "learning_rate": [0.01, 0.03, 0.05, 0.1],
    "max_depth": [5, 8, 12],
    "min_child_weight": [1, 5, 10],
    "subsample": [0.7, 0.8, 1.0],
    "gamma": [0, 0.1, 0.5],
    "reg_alpha": [0, 0.1, 1],
    "reg_lambda": [1, 5, 10],
}

# Grid of the random-forest search; a null depth means unlimited.
FOREST_SEARCH_GRID: dict[str, list] = {
    "num_trees": [100, 200, 300, 400],
    "max_depth": [None, 5, 8, 12],
    "min_rows_split": [2, 5, 10],
    "min_rows_leaf": [1, 2, 4, 8],
    "features_per_split": ["all", "sqrt", "0.8"],
    "bootstrap": [True, False],
}

# The fixed forest used as an untuned baseline.
BASELINE_FOREST = {
    "num_trees": 50,
    "max_depth": 6,
    "min_rows_leaf": 5,
    "features_per_split": "all",
    "seed": SEED,
}


@dataclass(frozen=True)
class SearchConfig:
    """Random search over a space: ``n_iter`` settings drawn with ``seed``, ``folds`` folds."""

    space: dict = field(default_factory=lambda: dict(BOOSTED_SEARCH_SPACE))
    n_iter: int = 30
    folds: int = 3
    seed: int = SEED
    parallelism: int = 4


@dataclass(frozen=True)
class SplitConfig:
    test_size: float = 0.2
    folds: int = 3


DEFAULT_CLEANING = CleaningConfig()
DEFAULT_SPLIT = SplitConfig()
