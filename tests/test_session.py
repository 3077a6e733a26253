from ledgerloom.session import checkpoint_root, fresh_dir


def test_checkpoint_root_reads_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()


def test_fresh_dirs_are_new_and_under_the_checkpoint_root(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark).rstrip("/") + "/ledgerloom/x-")


def test_splitter_runs_when_workers_start_outside_the_package_folder(tmp_path, data_root):
    import os
    import subprocess
    import sys

    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "run.py"
    script.write_text(
        "import sys\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"sys.path.insert(0, {package_root!r})\n"
        "from ledgerloom.plans import landing_jobs\n"
        f"print('rows', landing_jobs.typed_invoice_scan(spark, {data_root + '/sf0.001'!r}).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout
