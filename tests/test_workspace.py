"""Test cleanup of a Spark session's working directory."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

LOCAL_RUN_SCRIPT = """
from landbase.session import build_session
from landbase.workspace import materialize, shared_folder

spark = build_session("local[1]")
print(shared_folder(spark))
materialize(spark.range(1))
"""


def test_local_session_removes_its_temp_directory_on_exit(tmp_path):
    # Use an empty Spark conf directory, since the machine's config may specify a shared directory.
    env = os.environ | dict.fromkeys(("TMPDIR", "SPARK_CONF_DIR"), str(tmp_path))
    command = [sys.executable, "-c", LOCAL_RUN_SCRIPT]
    project_root = Path(__file__).parents[1]
    # The JVM inherits the output pipes, so this also waits for it to exit.
    result = subprocess.run(
        command,
        cwd=project_root,
        env=env,
        capture_output=True,
        text=True,
        timeout=120,
        check=True,
    )
    work_dir = Path(result.stdout.split()[-1])
    assert work_dir.parent == tmp_path and not work_dir.exists()
