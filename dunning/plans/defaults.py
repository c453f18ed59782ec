"""Default run parameters of the ready-made jobs.

The feeds cover calls, openings and payments from 2025-01-01 to 2025-06-30.
A daily job defaults to a busy opening day; period jobs to the whole span.
Every job takes these as keyword arguments, so a scheduler passes its own.
"""

import datetime as dt

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 6, 30)
PROCESS_DAY = dt.date(2025, 6, 7)
AS_OF = dt.date(2025, 6, 30)
REPORT_YEAR = 2025
REPORT_MONTH = 6
SINCE = dt.date(2025, 4, 1)
LOAD_TS = dt.datetime(2025, 6, 30, 23, 0, 0)
