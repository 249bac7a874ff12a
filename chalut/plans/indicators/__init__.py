"""Report indicators: each is a function of a model and a reference date returning a DataFrame.

Scalars come back as one-row frames; distributions as small ordered frames.
"""

import datetime as dt

# Reference date used when a caller gives none.
DEFAULT_REF = dt.date(2026, 6, 30)
