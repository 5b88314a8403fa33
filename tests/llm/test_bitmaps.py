"""Bitmaps of large sets: no value is lost, and the driver holds little for them."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from lamina.llm.bitmaps import SLOTS, bitmap, may_hold


def test_bitmap_of_a_spread_out_set_is_small_and_exact(spark):
    values = spark.range(0, SLOTS, 61).select((F.col("id") - 10 * SLOTS).alias("v"))
    tracemalloc.start()
    packed = bitmap(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    held = may_hold(packed, np.arange(SLOTS))
    assert held[::61].all() and held.sum() == len(held[::61])
    assert peak < 64 << 20
