"""Physical plans: no Python in the hot path, one scan per table, no join in the reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from typewise.operators.daily import daily_report
from typewise.operators.keys import key_report, weak_keys
from typewise.operators.trends import weak_keys_weekly
from typewise.sources.tables import Dataset


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Dataset(spark, f"{data_dir}/sf0.001")


def scans(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*{table}\.parquet\]", plan))


def test_key_report_scans_once_without_python_or_join(data):
    plan = plan_of(key_report(data.keys()))
    assert "Python" not in plan
    assert "Join" not in plan
    assert scans(plan, "key_log") == 1
    # Only the columns the report needs are read.
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    names = {field.split(":")[0] for field in read.split(",")}
    assert names == {"user_id", "timeStamp", "key", "hitCount", "missCount", "timeToType_ms"}


def test_daily_report_has_no_join_and_scans_each_table_once(data):
    plan = plan_of(daily_report(data.lessons(), data.keys()))
    assert "Python" not in plan
    assert "Join" not in plan
    assert scans(plan, "key_log") == 1
    assert scans(plan, "lesson_log") == 1


def test_weak_keys_limit_each_typist_before_ranking(data):
    plan = plan_of(weak_keys(key_report(data.keys(), sort=False)))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_small_side_is_broadcast_only_within_its_bound(spark):
    from typewise.operators.joins import join_small

    large = spark.range(10_000).selectExpr("id % 100 AS user_id", "id")
    small = spark.range(100).selectExpr("id AS user_id", "id * 2 AS mark")
    assert "BroadcastHashJoin" in plan_of(join_small(large, small, "user_id", "left"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(join_small(large, small, "user_id", "left", max_rows=10))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_join_beyond_the_bound_spreads_one_typist_over_tasks(spark):
    from pyspark.sql import functions as F

    from typewise.operators.joins import join_small

    large = spark.range(2_000).selectExpr("7L AS user_id", "id")
    small = spark.range(20).selectExpr("id AS user_id").groupBy("user_id").agg(F.max("user_id").alias("mark"))
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_small(large, small, "user_id", "left", max_rows=10)
        assert joined.columns == ["user_id", "id", "mark"]
        tasks = joined.groupBy(F.spark_partition_id(), "mark").count().collect()
        assert len(tasks) > 3 and sum(r["count"] for r in tasks) == 2_000 and {r.mark for r in tasks} == {7}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def test_import_filters_exports_without_shuffling_histograms(data):
    from typewise.operators.ingest import high_water_mark, newest_exports, rows_to_import

    plan = plan_of(rows_to_import(data.exports(), high_water_mark(data.lessons())))
    assert "BroadcastHashJoin" in plan
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan + plan_of(newest_exports(data.exports())))
    assert shuffled and not any("histogram" in columns for columns in shuffled)


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Arguments: (\w+partitioning)\(", plan)


def assert_rows_are_not_sorted_by_key(plan: str):
    """The first aggregation, over the key rows themselves, works with a hash table."""
    first = re.findall(r"^\(\d+\) (\w*Aggregate)\b.*$", plan, re.M)[0]
    assert first == "HashAggregate"


def test_pooled_key_report_needs_no_sorted_key_rows(data):
    assert_rows_are_not_sorted_by_key(plan_of(key_report(data.keys(), ())))


def test_pooled_weak_keys_need_no_sorted_key_rows(data):
    assert_rows_are_not_sorted_by_key(plan_of(weak_keys(key_report(data.keys(), (), sort=False), ())))


def test_weekly_weak_keys_need_no_sorted_key_rows(data):
    assert_rows_are_not_sorted_by_key(plan_of(weak_keys_weekly(data.keys())))
