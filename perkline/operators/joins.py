"""Join helpers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("perkline")

# Small dimension tables (keys, labels, per-file headers) up to this many rows
# are broadcast; a row of these tables is at most a few hundred bytes.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, what: str = "table") -> DataFrame:
    """Mark ``df`` for broadcast only once its row count is known to be small.

    Used for the small side of joins against the raw activity log, whose join
    keys are skewed (a shared account, a dominant sport, one large file): a
    broadcast join has no shuffle for a hot key to clog.  The count is taken
    with ``limit(max_rows + 1)``, so checking a large table stays cheap; a
    larger table is joined by a shuffle and adaptive execution splits any
    skewed partition.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("%s has more than %d rows; joining it by a shuffle", what, max_rows)
    return df
