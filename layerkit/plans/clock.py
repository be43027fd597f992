"""The pinned reporting clock for repeatable runs over the May 2024 feed.

Load stamps and song ages depend on when a job runs.  The batch jobs in
``layerkit.plans`` take ``audit_at`` and ``as_of`` parameters; these defaults
pin them to the day after the feed's last run date so that two runs of the
same job give identical tables.  Production callers pass their own values, or
``None`` for the query's clock.
"""

import datetime as dt

# Day that song ages are measured to.
DEFAULT_AS_OF = dt.date(2024, 6, 1)
# Load stamp written to audit_date.
DEFAULT_AUDIT_AT = dt.datetime(2024, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
# Run date used by the single-date jobs when none is given.
DEFAULT_RUN_DATE = "2024-05-21"
