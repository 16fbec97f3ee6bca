"""Event time from epoch seconds.

``timestamp_seconds`` maps seconds straight to an instant, with no local-time
step in between, so distinct seconds always give distinct instants (a round
trip through local text would merge the repeated daylight-saving hour).
Values in milliseconds are taken as seconds, as given, and land far in the
future; they are kept, not corrected. Seconds past what an instant can hold
(microseconds taken as seconds, for example) have no event time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# An instant is a 64-bit count of microseconds.
MOST_SECONDS = 2**63 // 1_000_000 - 1


def epoch_seconds_to_instant(col: str | Column) -> Column:
    """The instant ``col`` seconds after 1970-01-01 00:00:00 UTC, or null beyond the range of instants."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(-MOST_SECONDS, MOST_SECONDS), F.timestamp_seconds(c))
