"""Default run parameters.

A scheduler passes the real run date (``asof``) and run time; these defaults make
ad-hoc runs and tests repeatable. The monthly jobs run on the 8th, reading the last
full month before the run date.
"""

from __future__ import annotations

import datetime as dt

# Run date used when a caller gives none.
DEFAULT_ASOF = dt.date(2026, 7, 8)

# Seed of every hash-based split, score draw and model fit.
DEFAULT_SEED = 42

# Community box estimation (degrees): outlier share gate t1/t2, and the 1-D
# density clustering radius and minimum neighbourhood size.
T1 = 1.5
T2 = 0.2
EPS = 0.18
MIN_PTS = 35

# Corrected boxes are kept when they hold this many distinct users (inclusive).
MIN_BOX_USERS = 2
MAX_BOX_USERS = 3500


def run_timestamp(asof: dt.date) -> dt.datetime:
    """Run time of a monthly run: asof at 00:00 UTC."""
    return dt.datetime(asof.year, asof.month, asof.day, tzinfo=dt.timezone.utc)
