"""A plain Spark session, with no shared folder set beforehand, can run jobs and streams."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import os, sys
os.environ["SPARK_CONF_DIR"] = sys.argv[2]
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
from shoplens import streaming
from shoplens.plans import jobs
assert jobs.order_facts_job(spark, sys.argv[1]).count() > 0
assert streaming.stream_user_dimension(spark, sys.argv[1]).count() > 0
"""


def test_jobs_and_streams_in_a_plain_session(data_dir, scratch):
    repo = str(Path(__file__).resolve().parent.parent)
    run = [sys.executable, "-c", SCRIPT, str(data_dir / "sf0.001"), scratch]
    done = subprocess.run(run, env=os.environ | {"PYTHONPATH": repo, "SPARK_CONF_DIR": scratch}, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
