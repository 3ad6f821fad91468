"""The batch job runner: names, one answer, and refusing to replace earlier results."""

import os
import tempfile

import pytest

from bizlytics.__main__ import main
from tests.conftest import data_root


def test_answer_is_written_once(spark, capsys):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert main(["list", "--data", data_dir]) == 0
    names = capsys.readouterr().out.split()
    assert "bank_running_balance" in names and "delivery_ingredient_list_fixed" in names
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["answer", "subs_customer_count", "--data", data_dir, "--out", out]) == 0
    written = spark.read.parquet(os.path.join(out, "subs_customer_count"))
    assert written.count() == 1
    with pytest.raises(Exception):
        main(["answer", "subs_customer_count", "--data", data_dir, "--out", out])
    with pytest.raises(SystemExit):
        main(["answer", "nothing_here", "--data", data_dir, "--out", out])
