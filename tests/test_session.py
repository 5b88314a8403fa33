"""Jobs run in a session that sets nothing beyond Spark's own defaults."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from lamina.plans.zones import journal_mart_full

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", journal_mart_full(spark, sys.argv[1]).count())
"""


def test_a_load_runs_in_a_default_session(sf_small):
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf_small], cwd=home, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0
