"""The command-line entry runs an analysis and writes its result."""

from conftest import data_dir
from ticketlens.__main__ import main


def test_writes_result(spark, scratch):
    out = f"{scratch}/top"
    main(["top_violation_codes", "--data", data_dir("sf0.001"), "--year", "2017", "--out", out])
    assert spark.read.parquet(out).count() == 5
