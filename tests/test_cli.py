"""The command line runs the report build and the refresh end to end."""

from __future__ import annotations

import json

from typewise.__main__ import main
from typewise.plans.reports import read_key_csv


def test_report_and_refresh_commands(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    lessons, keys = f"{folder}/lesson_log.parquet", f"{folder}/key_log.parquet"
    assert main(["report", "--lessons", lessons, "--keys", keys, "--out", f"{scratch}/reports"]) == 0
    built = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert built["rows"]["key_csv"] == read_key_csv(spark, f"{scratch}/reports").count() > 0
    args = ["--store", f"{scratch}/store", "--base-lessons", lessons, "--base-keys", keys,
            "--exports", f"{folder}/lesson_exports.parquet"]
    assert main(["refresh", *args, "--out", f"{scratch}/refreshed"]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["batch"] is not None
    assert main(["import", *args]) == 0
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert again["batch"] is None
