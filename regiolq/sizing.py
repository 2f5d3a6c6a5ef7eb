"""Size-checked broadcasts and lineage cuts.

A side is broadcast only after its row count is checked against a bound;
beyond the bound the join stays a shuffle join. Dimension tables are small by
nature (a country has a few thousand municipalities and a few hundred industry
classes), but the check keeps a wrong input from exhausting executor memory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest side, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, what: str = "side") -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows' worth of counts, so it stays
    cheap even when the bound is exceeded.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("%s has more than %d rows; joining it with a shuffle", what, max_rows)
    return df


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's reliable checkpoint folder, or None when unset."""
    sc = df.sparkSession.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a
    DataFrame that reads it back, so a lost executor recomputes from there.

    When the session names no checkpoint folder the DataFrame is persisted
    instead (recomputable from its lineage).
    """
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    return df.persist()
