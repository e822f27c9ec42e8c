"""Command line for the batch and streaming jobs, for `spark-submit` or `python -m typewise`.

    python -m typewise report   --lessons L --keys K --out OUT
    python -m typewise import   --store S --base-lessons L --base-keys K --exports E
    python -m typewise refresh  --store S --base-lessons L --base-keys K --exports E --out OUT
    python -m typewise backfill --store S --base-lessons L --base-keys K --lesson-csv C --key-csv C
    python -m typewise stream   --store S --base-lessons L --base-keys K --export-files DIR --checkpoint CK

Paths may be on any file system Spark can reach. `--exports` is a Parquet
table of export rows as read; `--export-files` is a folder of export files
(see `typewise.sources.exports`).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from typewise import schemas
from typewise.plans import imports as plans
from typewise.plans.reports import build_reports
from typewise.sources.backfill import read_keystats_csv, read_lesson_csv
from typewise.sources.store import RawStore
from typewise.streaming.imports import start_import_stream


def _store(spark: SparkSession, args) -> RawStore:
    return RawStore(spark, args.store, args.base_lessons or [], args.base_keys or [])


def _exports(spark: SparkSession, path: str):
    return spark.read.schema(schemas.EXPORT_ROWS).parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="typewise", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="build the daily and key reports and the weak-key list")
    report.add_argument("--lessons", required=True, nargs="+")
    report.add_argument("--keys", required=True, nargs="+")
    report.add_argument("--out", required=True)
    report.add_argument("--single-file-csv", action="store_true")

    for name, text in (
        ("import", "import each typist's newest export above their mark"),
        ("refresh", "import, then rebuild every report"),
        ("backfill", "append CSV backfills as one batch"),
        ("stream", "import export files as they arrive"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--store", required=True)
        p.add_argument("--base-lessons", nargs="*")
        p.add_argument("--base-keys", nargs="*")
        if name in ("import", "refresh"):
            p.add_argument("--exports", required=True)
        if name == "refresh":
            p.add_argument("--out", required=True)
        if name == "backfill":
            p.add_argument("--lesson-csv", required=True, nargs="+")
            p.add_argument("--key-csv", required=True, nargs="+")
            p.add_argument("--user-id", type=int)
        if name == "stream":
            p.add_argument("--export-files", required=True)
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--max-files-per-trigger", type=int, default=64)
            p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"typewise-{args.command}").getOrCreate()
    summary: dict = {"command": args.command}
    if args.command == "report":
        lessons = spark.read.schema(schemas.LESSON_LOG).parquet(*args.lessons)
        keys = spark.read.schema(schemas.KEY_LOG).parquet(*args.keys)
        outputs = build_reports(lessons, keys, args.out, single_file_csv=args.single_file_csv)
        summary["rows"] = dict(outputs.counts())
    elif args.command == "import":
        result = plans.incremental_import(_store(spark, args), _exports(spark, args.exports))
        summary["batch"] = None if result.batch is None else result.batch.name
    elif args.command == "refresh":
        result = plans.refresh(_store(spark, args), _exports(spark, args.exports), args.out)
        summary["batch"] = None if result.imported.batch is None else result.imported.batch.name
        summary["rows"] = dict(result.reports.counts())
    elif args.command == "backfill":
        lessons = read_lesson_csv(spark, args.lesson_csv, args.user_id)
        keys = read_keystats_csv(spark, args.key_csv, args.user_id)
        summary["batch"] = plans.backfill(_store(spark, args), lessons, keys).name
    elif args.command == "stream":
        query = start_import_stream(
            spark,
            args.export_files,
            _store(spark, args),
            args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=not args.continuous,
        )
        if args.continuous:
            query.awaitTermination()
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
