"""Files that the jobs write, read back: counts, fields and the command line."""

from __future__ import annotations

import json

from kestrel import cli
from kestrel.plans.log_exports import quote_log_exports
from pyspark.sql import functions as F


def test_exports_report_what_the_files_hold(spark, data_root, scratch):
    folder, out = f"{data_root}/sf0.001", f"{scratch}/out"
    report = {r["file"]: tuple(r)[1:] for r in quote_log_exports(spark, folder, out).collect()}
    assert list(report) == ["features_train", "records_train", "features_test", "records_test"]
    for name, (read, invalid, written) in report.items():
        lines = spark.read.text(f"{out}/{name}")
        assert written == lines.count() == lines.select(F.split("value", ",")[0]).distinct().count() > 0
        assert {r[0] for r in lines.select(F.size(F.split("value", ","))).distinct().collect()} == {39 if "features" in name else 25}
        assert read == spark.read.parquet(f"{folder}/quote_{name.split('_')[1]}.parquet").count() and 0 <= invalid < read
    for log in ("train", "test"):
        spark.read.parquet(f"{folder}/quote_{log}.parquet").limit(0).write.parquet(f"{scratch}/empty/quote_{log}.parquet")
    assert [tuple(r)[1:] for r in quote_log_exports(spark, f"{scratch}/empty").collect()] == [(0, 0, 0)] * 4


def test_the_command_line_writes_files_and_reports(spark, scratch, capsys):
    spark.createDataFrame([("a b a",), ("b",)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    assert cli.main(["wordcount", "--input", f"{scratch}/lines", "--output", f"{scratch}/words"]) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"total_tokens": 4}
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/words").collect()) == ["(a,2)", "(b,2)"]
