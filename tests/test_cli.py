"""The command-line entry runs a job and saves its result."""

from __future__ import annotations

import os
import tempfile

from workforce.__main__ import main


def test_cli_saves_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="workforce-cli-")
    assert main(["headcount_total", sf0001, "--as-of", "2024-12-31", "--out", out]) == 0
    assert os.path.isdir(os.path.join(out, "headcount_total"))
