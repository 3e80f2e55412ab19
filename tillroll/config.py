"""Domain constants and thresholds, gathered in one frozen object.

Operators take a ``RetailConfig`` (defaulting to ``DEFAULT_CONFIG``) instead of
hard-coding numbers, so a team can re-run any job with other thresholds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RetailConfig:
    # Series grain: one item in one store.
    series_keys: tuple[str, ...] = ("item_id", "store_id")
    # Identifier columns of a weekly delivery, in their usual order.
    id_columns: tuple[str, ...] = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")

    # Day d_1 of the retail calendar, and the last observed day (later days are the forecast horizon).
    origin: dt.date = dt.date(2011, 1, 29)
    last_day: int = 1941
    days_per_week: int = 7
    # Delivery weeks that may be loaded: 0 .. last_week.
    last_week: int = 277

    # Known domains.
    states: tuple[str, ...] = ("CA", "TX", "WI")
    categories: tuple[str, ...] = ("FOODS", "HOBBIES", "HOUSEHOLD")
    event_types: tuple[str, ...] = ("Sporting", "Cultural", "National", "Religious")
    # Suffix of a well-formed series id: <item_id>_<store_id>_evaluation.
    id_suffix: str = "_evaluation"
    # (month, day) on which every store is closed.
    closed_days: tuple[tuple[int, int], ...] = ((12, 25),)

    # Same day last year.
    last_year_lag: int = 364

    # Sales spike: sales > factor x median of selling days and sales >= min units.
    spike_factor: int = 10
    spike_min_units: int = 20

    # Stock-out detection.
    trailing_rows: int = 56
    min_history: int = 28
    conservative_min_rate: float = 1.0
    conservative_min_run: int = 14
    nb_min_run: int = 7
    nb_p_value: float = 0.001
    overdispersion: float = 1.0001

    # Price diagnostics: outlier when beyond factor x or below 1/factor of the series median.
    price_outlier_factor: int = 5
    # Last cent digits that are unusual for shelf prices.
    odd_cent_digits: tuple[int, ...] = (2, 3, 4, 6)

    # Volume diagnostics: centred rolling median over +/- radius calendar days.
    rolling_radius: int = 14
    low_day_ratio: float = 0.1
    store_low_ratio: float = 0.5

    # Loads.
    log_message_limit: int = 1000
    freshness_warn_days: float = 8.0

    # Backtests and inventory.
    cut_starts: tuple[int, ...] = (1858, 1886, 1914)
    horizon: int = 28
    mean_windows: tuple[int, ...] = (28, 30)
    seasonal_period: int = 7
    croston_alpha: float = 0.1
    block_days: int = 7
    abc_cuts: tuple[float, float] = (0.8, 0.95)
    adi_cut: float = 1.32
    cv2_cut: float = 0.49
    lead_time: int = 7
    service_quantiles: tuple[float, ...] = (0.5, 0.8, 0.9, 0.95, 0.99)
    min_windows_per_series: int = 8


DEFAULT_CONFIG = RetailConfig()
