"""A table of marks of fixed size that tells tasks which of many keys matter.

Any number of keys fits in. Two keys may share a mark, so a mark only rules keys out; whoever uses it
checks exactly afterwards. The more keys there are, the fewer are ruled out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB.
MARKS = 1 << 26


def marks_of(keys: DataFrame) -> np.ndarray:
    """A bit for the `hash` of each row; the driver gets MARKS bits at most, however many rows there are."""
    slot = keys.select(F.expr(f"hash & {MARKS - 1}L").alias("slot"))
    word = F.expr("bit_or(shiftleft(1L, int(slot & 63)))")
    found = slot.groupBy(F.expr("slot div 64").alias("place")).agg(word.alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the hashes (unsigned 64-bit) has a mark."""
    slots = hashes % np.uint64(MARKS)
    return (marks[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
