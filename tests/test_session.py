"""The shared checkpoint folder and lineage cuts."""

import contextlib
import io
import os
import subprocess
import sys

from conftest import ROOT, data_dir
from pampaclima.session import CHECKPOINT_SETTING, checkpoint_root, checkpointed, partitions_for


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    assert root == (spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert checkpoint_root(spark) == root


def test_checkpointed_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 1000).selectExpr("id % 7 AS k", "id").groupBy("k").count()
    cut = checkpointed(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        cut.explain()
    assert "Exchange" not in plan.getvalue()


def test_jobs_run_without_a_preset_checkpoint_folder(tmp_path):
    code = (
        "from pampaclima.session import local_session\n"
        "from pampaclima.plans.panel import panel_profile\n"
        "spark = local_session(cores=4, shuffle_partitions=4)\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        f"print('rows', panel_profile(spark, {data_dir('sf0.001')!r}).count())\n"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "rows 10" in done.stdout, done.stderr[-2000:]


def test_partitions_grow_with_the_rows(spark):
    least = spark.sparkContext.defaultParallelism
    assert [partitions_for(spark.range(n), 10) for n in (0, 5, 1005)] == [least, least, 101]
