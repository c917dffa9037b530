"""Runnable jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs
that write take a fresh folder under the session's shared checkpoint folder.
"""

import datetime as dt

# The as-of time of the cleaning, retention and product jobs.
AS_OF = dt.datetime(2026, 1, 1)
