"""Which values may be in a set, told to every task by a bitmap of fixed size.

A bitmap only saves work: what it lets through by chance does no harm to the
jobs that use it, and with more values than bits it merely lets all through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25
#: A prime below 2 ** BITS; values are hashes or ids, so their remainders are even enough.
SLOTS = 33_554_393


def slots(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int64) % SLOTS


def bitmap(values: DataFrame) -> np.ndarray:
    """For each slot, whether a value of the frame's only column falls on it.

    The driver receives at most one number for 64 slots, about 520,000, and
    keeps them as they are, so it holds a few megabytes whatever the set's size.
    """
    slot = F.pmod(F.col(values.columns[0]), F.lit(SLOTS))
    words = values.select(F.floor(slot / 64).cast("long").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")).alias("bit"))
    held = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).where("word is not null").toArrow()
    out = np.zeros(SLOTS // 64 + 1, dtype="<i8")
    out[held["word"].to_numpy()] = held["bits"].to_numpy()
    return out.view(np.uint8)


def may_hold(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per value, whether it may be in the set."""
    at = slots(values)
    return (packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
