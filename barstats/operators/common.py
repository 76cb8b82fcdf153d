"""Join helpers that keep small per-contract tables from forcing a shuffle of the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.sources.scratch import checkpoint_dir

# A per-contract table is broadcast only below this many rows; beyond it the join is
# left to a shuffle join (with AQE skew handling) instead.
MAX_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a table with one row per key, broadcasting it only under a size bound.

    The small side is checkpointed and counted first, so the bound is a measured fact, not an
    estimate, and nothing stays cached in long-running streams. Per-contract tables have one
    row per contract, which keeps them far below the bound; the shuffle path exists for stores
    with extremely many contracts.
    """
    checkpoint_dir(small.sparkSession)
    small = small.checkpoint()
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def keep_contracts(df: DataFrame, contracts: DataFrame,
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose contract is in the one-column table ``contracts``."""
    return join_small(df, contracts.select("contract").distinct(), "contract", "left_semi",
                      max_rows)
