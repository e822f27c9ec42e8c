"""Joins against small per-typist tables, broadcast only behind a size check.

Marks, newest exports and touched typists have one row per typist or per
export file, far fewer than the rows they are joined with. When such a table
is counted to be within `BROADCAST_ROWS`, it is broadcast and the large side
is never shuffled. Beyond that both sides are shuffled: each typist's rows are
then spread over `SPREAD` tasks and the small side is sent to all of them, so
that a typist who owns a third of all rows does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from typewise.session import shared_folder

# Largest per-typist table broadcast to every task (rows of a few columns each).
BROADCAST_ROWS = 1_000_000
# Tasks that share one typist's rows when the small side is too large to broadcast.
SPREAD = 16


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """`large.join(small, on, how)`, broadcasting `small` when it has at most `max_rows` rows.

    `how` is inner, left, left_semi or left_anti: joins that keep no row of
    `small` by itself. `small` is computed once: its rows are written to the checkpoint folder and counted there.
    """
    shared_folder(small.sparkSession)
    small = small.checkpoint()
    keys = [on] if isinstance(on, str) else list(on)
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), keys, how)
    # A hash of the row, not a random number, so that a repeated task spreads its rows the same way.
    plain = [large[f.name] for f in large.schema if isinstance(f.dataType, AtomicType)]
    spread = large.withColumn("_part", F.pmod(F.xxhash64(*plain), F.lit(SPREAD)).cast("int"))
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return spread.join(copies, [*keys, "_part"], how).drop("_part")
