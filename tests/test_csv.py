"""CSV backfills and report CSVs: keys survive a write and read unchanged."""

from __future__ import annotations

import os

from tests.builders import key_rows
from typewise.operators.keys import key_report
from typewise.plans.reports import build_reports, read_key_csv, read_weak_keys_csv
from typewise.sources.backfill import (
    import_keystats_csv,
    import_lessons_csv,
    read_keystats_csv,
    read_lesson_csv,
)
from typewise.sources.reports import export_csv, export_weak_keys_csv, key_report_schema, read_csv_output

TRICKY_KEYS = [" ", '"', ",", "\n", "  ", "\t", "ж", "😀", "Shift", "a", "A", "'"]


def test_key_report_csv_round_trip(spark, scratch):
    rows = [(i, 1, f"2025-03-0{1 + i % 9}T10:00:00.000Z", 0, k, 10 + i, i % 3, 100 + i) for i, k in enumerate(TRICKY_KEYS)]
    report = key_report(key_rows(spark, rows))
    export_csv(report, f"{scratch}/csv/key_metrics")
    back = read_key_csv(spark, scratch)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    assert back.columns == report.columns


def test_weak_keys_csv_not_written_when_empty(spark, scratch):
    rows = [(1, 1, "2025-03-01T10:00:00.000Z", 97, "a", 10, 1, 100)]
    report = key_report(key_rows(spark, rows))
    parent = f"{scratch}/weak"
    export_weak_keys_csv(report, parent)
    assert export_weak_keys_csv(report.where("attempts > 1000"), parent) is None
    back = read_csv_output(spark, parent, key_report_schema(("user_id",)))
    assert [r.key for r in back.collect()] == ["a"]


def test_build_reports_skips_empty_weak_list(spark, scratch):
    from tests.builders import lesson_rows

    lessons = lesson_rows(spark, [(1, 1, "2025-03-01T10:00:00.000Z", "us", "words", 10, 1000, 1, 200.0)])
    keys = key_rows(spark, [(1, 1, "2025-03-01T10:00:00.000Z", 97, "a", 10, 1, 100)])
    out = build_reports(lessons, keys, scratch)
    assert out.counts() == [
        ("daily_table", 1), ("daily_csv", 1), ("key_table", 1), ("key_csv", 1), ("weak_keys_csv", 0)
    ]
    assert read_weak_keys_csv(spark, scratch).count() == 0


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_backfill_csv_reordered_columns_and_counts_with_decimals(spark, scratch):
    # Made-up backfill files: columns out of order, counts written as '112.0', odd keys.
    lessons = _write(
        f"{scratch}/lessons.csv",
        "speed,errors,timeStamp,length,layout,time_ms,textType\n"
        "234.991,11,2018-12-23T21:07:31.000Z,146.0,us,37278,letters\n"
        ",3.5,2019-01-01T00:00:00.000Z,x,de,,words\n",
    )
    keys = _write(
        f"{scratch}/keystats.csv",
        'key,timeStamp,codePoint,hitCount,missCount,timeToType_ms\n'
        ' ,2018-12-23T21:07:31.000Z,32.0,26,2,301\n'
        '"""",2018-12-23T21:07:31.000Z,34,1.0,0,\n'
        '",",2018-12-23T21:07:31.000Z,44,3,1,150\n'
        '"\n",2018-12-23T21:07:31.000Z,10,1,0,90\n'
        'Shift,2018-12-23T21:07:31.000Z,,4,0,80\n'
        '  ,2018-12-23T21:07:31.000Z,32,1,0,70\n',
    )
    typed_lessons = import_lessons_csv(read_lesson_csv(spark, lessons, user_id=9)).collect()
    assert [tuple(r) for r in typed_lessons] == [
        (9, "2018-12-23T21:07:31.000Z", "us", "letters", 146, 37278, 11, 234.991),
        (9, "2019-01-01T00:00:00.000Z", "de", "words", None, None, None, None),
    ]
    typed_keys = import_keystats_csv(read_keystats_csv(spark, keys, user_id=9)).collect()
    assert [(r.key, r.codePoint, r.hitCount, r.timeToType_ms) for r in typed_keys] == [
        (" ", 32, 26, 301), ('"', 34, 1, None), (",", 44, 3, 150), ("\n", 10, 1, 90),
        ("Shift", None, 4, 80), ("  ", 32, 1, 70),
    ]
