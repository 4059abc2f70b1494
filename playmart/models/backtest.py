"""The backtest cutoff: models are trained on data before this date and evaluated on the rest."""

import datetime as dt

DEFAULT_CUTOFF = dt.date(2025, 1, 13)
