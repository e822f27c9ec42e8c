"""Jobs over a dataset folder: each takes a SparkSession and the folder holding the
typing tables (`lesson_log`, `key_log`, `lesson_exports`, `lesson_csv`,
`key_csv` as Parquet) and returns a DataFrame.

Reports are per typist (`user_id`); the `*_global` jobs pool every row as if
one typist had typed them all. Jobs that import or write keep the given
tables as the read-only base of a raw store and write under a fresh folder
in the cluster's shared checkpoint folder (see `typewise.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise import schemas
from typewise.functions import calendar_date, keystrokes as keystroke_count, lesson_day as day_of
from typewise.functions import words_per_minute as wpm_of
from typewise.operators import daily as daily_ops
from typewise.operators import ingest as ingest_ops
from typewise.operators import keys as key_ops
from typewise.operators import peers as peer_ops
from typewise.operators import quality as quality_ops
from typewise.operators import sittings as sitting_ops
from typewise.operators import trends as trend_ops
from typewise.plans import catch_up as catch_up_plans
from typewise.plans import imports as import_plans
from typewise.plans import repair as repair_plans
from typewise.plans import reports as report_plans
from typewise.session import run_folder
from typewise.sources import backfill as csv_backfill
from typewise.sources import reports as outputs
from typewise.sources.store import RawStore
from typewise.sources.tables import Dataset
from typewise.streaming import aggregates as stream_aggs

TYPIST = ("user_id",)
POOLED: tuple[str, ...] = ()


def _data(spark: SparkSession, root: str) -> Dataset:
    return Dataset(spark, root)


def _store(spark: SparkSession, root: str, job: str) -> tuple[RawStore, str]:
    """A store over the folder's lesson and key tables, in a fresh run folder; and that folder."""
    data = _data(spark, root)
    run = run_folder(spark, job)
    store = RawStore(
        spark,
        f"{run}/store",
        base_lessons=[data.path("lesson_log")],
        base_keys=[data.path("key_log")],
    )
    return store, run


# Daily aggregates -----------------------------------------------------------


def daily_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and day: lesson count, characters, errors, mean words per minute."""
    return daily_ops.daily_lessons(_data(spark, root).lessons())


def daily_keystrokes(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and day of the key rows: keystrokes and mean latency."""
    return daily_ops.daily_keystrokes(_data(spark, root).keys())


def join_daily_sources(spark: SparkSession, root: str) -> DataFrame:
    """Daily lesson and key aggregates side by side, a day on either side kept."""
    data = _data(spark, root)
    return daily_ops.join_daily_sources(data.lessons(), data.keys())


def lesson_ttfe(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and lesson timestamp with a miss: least latency on missed keys."""
    return daily_ops.lesson_ttfe(_data(spark, root).keys())


def daily_ttfe(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and day: mean of the lessons' least latencies on missed keys."""
    return daily_ops.daily_ttfe(_data(spark, root).keys())


def join_daily_ttfe(spark: SparkSession, root: str) -> DataFrame:
    """Joined daily rows with the day's mean first-error latency."""
    data = _data(spark, root)
    return daily_ops.join_daily_ttfe(data.lessons(), data.keys())


def fill_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Joined daily rows with missing totals set to zero."""
    data = _data(spark, root)
    return daily_ops.fill_daily_totals(daily_ops.join_daily_sources(data.lessons(), data.keys()))


def _rated_days(spark: SparkSession, root: str) -> DataFrame:
    data = _data(spark, root)
    return daily_ops.add_day_rates(daily_ops.fill_daily_totals(daily_ops.join_daily_sources(data.lessons(), data.keys())))


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and day: errors per character."""
    return _rated_days(spark, root).select("user_id", "day", "error_rate")


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and day: one minus the error rate."""
    return _rated_days(spark, root).select("user_id", "day", "avg_accuracy")


def lesson_day(spark: SparkSession, root: str) -> DataFrame:
    """The day of each stored lesson."""
    return _data(spark, root).lessons().select("id", day_of().alias("day"))


def words_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Words per minute of each stored lesson."""
    return _data(spark, root).lessons().select("id", wpm_of().alias("wpm"))


def normalise_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct day text of the stores with its calendar date, or NULL."""
    data = _data(spark, root)
    days = (
        data.lessons()
        .select(day_of().alias("day"))
        .unionByName(data.keys().select(day_of().alias("day")))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.select("day", calendar_date("day").alias("date"))


def _rolling(spark: SparkSession, root: str, column: str) -> DataFrame:
    data = _data(spark, root)
    return daily_ops.rolling_daily(data.lessons(), data.keys()).select("user_id", "day", "date", column)


def rolling_7d_wpm(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily words per minute over the typist's last seven active days."""
    return _rolling(spark, root, "rolling_7d_wpm")


def rolling_30d_wpm(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily words per minute over the typist's last thirty active days."""
    return _rolling(spark, root, "rolling_30d_wpm")


def rolling_7d_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily error rate over the typist's last seven active days."""
    return _rolling(spark, root, "rolling_7d_error_rate")


def rolling_30d_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily error rate over the typist's last thirty active days."""
    return _rolling(spark, root, "rolling_30d_error_rate")


def rolling_7d_latency(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily key latency over the typist's last seven active days."""
    return _rolling(spark, root, "rolling_7d_latency")


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily report per typist."""
    data = _data(spark, root)
    return daily_ops.daily_report(data.lessons(), data.keys(), TYPIST)


def daily_metrics_global(spark: SparkSession, root: str) -> DataFrame:
    """The daily report over all rows pooled as one typist."""
    data = _data(spark, root)
    return daily_ops.daily_report(data.lessons(), data.keys(), POOLED)


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The daily report in typist and date order, invalid and missing days last."""
    data = _data(spark, root)
    return daily_ops.daily_report(data.lessons(), data.keys(), TYPIST, sort=True)


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Daily report rows conformed to the stored daily table's columns (absent ttke as NULL)."""
    data = _data(spark, root)
    return schemas.conform_columns(
        daily_ops.daily_report(data.lessons(), data.keys(), TYPIST, sort=False), outputs.daily_table_schema(TYPIST)
    )


# Key aggregates -------------------------------------------------------------


def valid_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key rows with a usable key."""
    return key_ops.valid_keys(_data(spark, root).keys())


def missed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Key rows with at least one miss."""
    return key_ops.missed_entries(_data(spark, root).keys())


def keystrokes(spark: SparkSession, root: str) -> DataFrame:
    """Keystrokes of each stored key row."""
    return _data(spark, root).keys().select("id", keystroke_count().alias("keystrokes"))


def key_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and valid key: attempts, misses, mean latency, last timestamp."""
    return key_ops.key_totals(_data(spark, root).keys())


def key_state(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and valid key: mergeable totals (sums, latency sum and count, extremes)."""
    return key_ops.key_state(_data(spark, root).keys())


def key_ttke(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and valid key with a miss: least latency on misses."""
    return key_ops.key_ttke(_data(spark, root).keys())


def join_key_ttke(spark: SparkSession, root: str) -> DataFrame:
    """Key totals with the least latency on misses attached."""
    return key_ops.key_summary(_data(spark, root).keys())


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return key_ops.score_keys(key_ops.key_summary(_data(spark, root).keys()))


def miss_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and key: misses per attempt."""
    return _scored(spark, root).select("user_id", "key", "miss_rate")


def impute_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and key: mean latency, or the typist's median where missing."""
    return key_ops.impute_latency(key_ops.key_totals(_data(spark, root).keys())).select("user_id", "key", "lat")


def latency_p95(spark: SparkSession, root: str) -> DataFrame:
    """Per typist: exact 95th percentile of the imputed key latencies (1.0 if <= 0)."""
    imputed = key_ops.impute_latency(key_ops.key_totals(_data(spark, root).keys()))
    raw = F.percentile("lat", key_ops.LATENCY_SCALE_PERCENTILE)
    return imputed.groupBy("user_id").agg(
        F.when(raw <= 0, F.lit(1.0)).otherwise(raw).alias("p95")
    )


def normalised_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and key: imputed latency over the typist's p95, clipped to [0, 1]."""
    return _scored(spark, root).select("user_id", "key", "norm_latency")


def rarity_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and key: 1.0 below 200 attempts, else 0.0."""
    return _scored(spark, root).select("user_id", "key", "rarity_penalty")


def weak_score(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and key: the weighted weakness score."""
    return _scored(spark, root).select("user_id", "key", "weak_score")


def key_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The key report per typist."""
    return key_ops.key_report(_data(spark, root).keys(), TYPIST)


def key_metrics_global(spark: SparkSession, root: str) -> DataFrame:
    """The key report over all rows pooled as one typist."""
    return key_ops.key_report(_data(spark, root).keys(), POOLED)


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The key report in typist and key (code-point) order."""
    return key_ops.key_report(_data(spark, root).keys(), TYPIST, sort=True)


def practised_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key report rows with at least 200 attempts."""
    return key_ops.practised_keys(key_ops.key_report(_data(spark, root).keys(), TYPIST, sort=False))


def weak_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per typist: the 20 weakest keys among keys with at least 200 attempts."""
    return key_ops.weak_keys(key_ops.key_report(_data(spark, root).keys(), TYPIST, sort=False), TYPIST)


def weak_keys_global(spark: SparkSession, root: str) -> DataFrame:
    """The 20 weakest keys over all rows pooled as one typist."""
    return key_ops.weak_keys(key_ops.key_report(_data(spark, root).keys(), POOLED, sort=False), POOLED)


# Exports and the import ------------------------------------------------------


def flatten_lessons(spark: SparkSession, root: str) -> DataFrame:
    """One stored-lesson row per export row."""
    return ingest_ops.flatten_lessons(_data(spark, root).exports())


def flatten_keystats(spark: SparkSession, root: str) -> DataFrame:
    """One key row per histogram entry of every export row."""
    return ingest_ops.flatten_keystats(_data(spark, root).exports())


def decode_key(spark: SparkSession, root: str) -> DataFrame:
    """Each code point text of the exports with its number and key."""
    return ingest_ops.decode_key_table(_data(spark, root).exports())


def invalid_code_points(spark: SparkSession, root: str) -> DataFrame:
    """Histogram entries whose code point gives no key, written apart and read back."""
    parent = f"{run_folder(spark, 'invalid_code_points')}/invalid_code_points"
    outputs.replace_parquet(ingest_ops.invalid_code_points(_data(spark, root).exports()), parent)
    return outputs.read_parquet_output(spark, parent, schemas.INVALID_ENTRY)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Per typist: the newest stored lesson timestamp."""
    return ingest_ops.high_water_mark(_data(spark, root).lessons())


def new_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Export rows of any export after the typist's mark."""
    data = _data(spark, root)
    return ingest_ops.new_lessons(data.exports(), data.lessons())


def dropped_late_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Lessons of the newest export at or before the mark that were never stored."""
    data = _data(spark, root)
    return ingest_ops.dropped_late_lessons(data.exports(), data.lessons())


def _imported(spark: SparkSession, root: str, job: str) -> tuple[RawStore, import_plans.ImportResult]:
    store, _ = _store(spark, root, job)
    return store, import_plans.incremental_import(store, _data(spark, root).exports())


def _lesson_rows(df: DataFrame) -> DataFrame:
    return df.select("user_id", *ingest_ops.STORED_LESSON_FIELDS)


def _key_rows(df: DataFrame) -> DataFrame:
    return df.select("user_id", *ingest_ops.STORED_KEY_FIELDS)


def incremental_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the newest exports above each typist's mark; the lesson rows appended."""
    store, result = _imported(spark, root, "incremental_import")
    if result.batch is None:
        return spark.createDataFrame([], schemas.LESSON_ROW)
    return _lesson_rows(store.batch_lessons(result.batch))


def incremental_import_keystats(spark: SparkSession, root: str) -> DataFrame:
    """Import the newest exports; the key rows appended."""
    store, result = _imported(spark, root, "incremental_import")
    if result.batch is None:
        return spark.createDataFrame([], schemas.KEY_ROW)
    return _key_rows(store.batch_keys(result.batch))


def append_raw(spark: SparkSession, root: str) -> DataFrame:
    """The lesson store after appending the import, read back."""
    store, _ = _imported(spark, root, "append_raw")
    return _lesson_rows(store.lessons())


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Cast and append both CSV backfills as one batch; rows appended per table."""
    data = _data(spark, root)
    store, _ = _store(spark, root, "backfill")
    batch = import_plans.backfill(store, data.lesson_csv(), data.key_csv())
    counts = [
        ("lesson_log", store.batch_lessons(batch).count()),
        ("key_log", store.batch_keys(batch).count()),
    ]
    return spark.createDataFrame(counts, "table string, rows_appended long")


def import_lessons_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed lesson rows from the lesson backfill lines, appended to the lesson store; read back."""
    store, _ = _store(spark, root, "import_lessons_csv")
    lessons = csv_backfill.import_lessons_csv(_data(spark, root).lesson_csv())
    batch = store.append(lessons, spark.createDataFrame([], schemas.KEY_ROW))
    return store.batch_lessons(batch)


def import_keystats_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed key rows from the key backfill lines, appended to the key store; read back."""
    store, _ = _store(spark, root, "import_keystats_csv")
    keys = csv_backfill.import_keystats_csv(_data(spark, root).key_csv())
    batch = store.append(spark.createDataFrame([], schemas.LESSON_ROW), keys)
    return store.batch_keys(batch)


# Report outputs ---------------------------------------------------------------


def _built(spark: SparkSession, root: str, job: str) -> report_plans.ReportOutputs:
    data = _data(spark, root)
    return report_plans.build_reports(data.lessons(), data.keys(), f"{run_folder(spark, job)}/reports")


def build_reports(spark: SparkSession, root: str) -> DataFrame:
    """Build and write all five report outputs; rows written per output."""
    built = _built(spark, root, "build_reports")
    return spark.createDataFrame(built.counts(), "output string, rows long")


def write_daily_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored daily table; read back."""
    data = _data(spark, root)
    parent = f"{run_folder(spark, 'write_daily_table')}/{report_plans.DAILY_TABLE}"
    outputs.write_daily_table(daily_ops.daily_report(data.lessons(), data.keys(), TYPIST, sort=False), parent, TYPIST)
    return outputs.read_parquet_output(spark, parent, outputs.daily_table_schema(TYPIST))


def write_key_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored key table; read back."""
    parent = f"{run_folder(spark, 'write_key_table')}/{report_plans.KEY_TABLE}"
    outputs.write_key_table(key_ops.key_report(_data(spark, root).keys(), TYPIST, sort=False), parent, TYPIST)
    return outputs.read_parquet_output(spark, parent, outputs.key_table_schema(TYPIST))


def export_reports_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily and key report CSVs; the key CSV read back."""
    data = _data(spark, root)
    out = f"{run_folder(spark, 'export_reports_csv')}"
    outputs.export_csv(daily_ops.daily_report(data.lessons(), data.keys(), TYPIST), f"{out}/{report_plans.DAILY_CSV}")
    outputs.export_csv(key_ops.key_report(data.keys(), TYPIST), f"{out}/{report_plans.KEY_CSV}")
    return report_plans.read_key_csv(spark, out)


def export_weak_keys_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the weak-key CSV unless empty; read back."""
    out = f"{run_folder(spark, 'export_weak_keys_csv')}"
    report = key_ops.key_report(_data(spark, root).keys(), TYPIST, sort=False)
    outputs.export_weak_keys_csv(key_ops.weak_keys(report, TYPIST), f"{out}/{report_plans.WEAK_KEYS_CSV}")
    return report_plans.read_weak_keys_csv(spark, out)


def _refreshed(spark: SparkSession, root: str, job: str) -> tuple[RawStore, import_plans.RefreshResult]:
    store, run = _store(spark, root, job)
    return store, import_plans.refresh(store, _data(spark, root).exports(), f"{run}/reports")


def refresh(spark: SparkSession, root: str) -> DataFrame:
    """Import, rebuild every report; the rebuilt key report as written."""
    _, result = _refreshed(spark, root, "refresh")
    return report_plans.read_key_csv(spark, result.reports.root)


def refresh_daily(spark: SparkSession, root: str) -> DataFrame:
    """Import, rebuild every report; the rebuilt daily report as written."""
    _, result = _refreshed(spark, root, "refresh")
    return report_plans.read_daily_csv(spark, result.reports.root)


def refresh_changed_typists(spark: SparkSession, root: str) -> DataFrame:
    """Key reports updated after an import; the rows of the typists it touched.

    The reports are first built from the stored tables, as an earlier refresh would have.
    """
    store, run = _store(spark, root, "refresh_changed_typists")
    catch_up_plans.catch_up_key_reports(store, run)
    return catch_up_plans.refresh_changed_typists(store, _data(spark, root).exports(), run)


def refresh_daily_changed_typists(spark: SparkSession, root: str) -> DataFrame:
    """Daily reports updated after an import; the rows of the typists it touched."""
    store, run = _store(spark, root, "refresh_daily_changed_typists")
    catch_up_plans.catch_up_daily_reports(store, run)
    return catch_up_plans.refresh_daily_changed_typists(store, _data(spark, root).exports(), run)


def catch_up_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stored reports brought up to date after an import and a backfill that no report run followed.

    The reports are first built from the stored tables. Returns the key reports of all typists.
    """
    data = _data(spark, root)
    store, run = _store(spark, root, "catch_up_reports")
    catch_up_plans.catch_up_reports(store, run)
    import_plans.incremental_import(store, data.exports())
    import_plans.backfill(store, data.lesson_csv(), data.key_csv())
    catch_up_plans.catch_up_reports(store, run)
    return catch_up_plans.read_key_reports(spark, run)


def weak_keys_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each typist's weak keys as they stood at the end of every week they practised."""
    return trend_ops.weak_keys_weekly(_data(spark, root).keys())


def key_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per typist and key: how latency and miss rate change from day to day."""
    return trend_ops.key_trends(_data(spark, root).keys())


def practice_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each typist's lessons grouped into sittings, with their length, errors and speed."""
    return sitting_ops.practice_sessions(_data(spark, root).lessons())


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Typists with lessons that ran at the same time."""
    return sitting_ops.shared_accounts(_data(spark, root).lessons())


def peer_key_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each practised key's misses and latency ranked among all typists who practised it."""
    return peer_ops.peer_key_ranks(key_ops.key_report(_data(spark, root).keys(), TYPIST, sort=False))


def cohort_progress(spark: SparkSession, root: str) -> DataFrame:
    """Retention and gain in speed by the month in which typists began."""
    return peer_ops.cohort_progress(_data(spark, root).lessons())


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of one refresh per typist with exports."""
    data = _data(spark, root)
    store, result = _refreshed(spark, root, "run_counts")
    batch = result.imported.batch
    seen = import_plans.newest_export_sizes(data.exports())

    def per_typist(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    counts = [seen]
    if batch is not None:
        counts.append(per_typist(store.batch_lessons(batch), "new_lessons"))
        counts.append(per_typist(store.batch_keys(batch), "new_key_rows"))
    counts.append(per_typist(report_plans.read_daily_csv(spark, result.reports.root), "daily_rows"))
    counts.append(per_typist(report_plans.read_key_csv(spark, result.reports.root), "keys"))
    out = counts[0]
    for extra in counts[1:]:
        out = out.join(extra, "user_id", "left")
    for name in ("new_lessons", "new_key_rows"):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(0).cast("long"))
    names = ("lessons_seen", "new_lessons", "new_key_rows", "daily_rows", "keys")
    return out.fillna(0, subset=list(names)).select("user_id", *names)


# Store checks -----------------------------------------------------------------


def duplicate_lesson_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored lesson content that appears more than once."""
    return quality_ops.duplicate_lesson_rows(_data(spark, root).lessons())


def orphan_keystats(spark: SparkSession, root: str) -> DataFrame:
    """Stored key rows whose lesson is missing."""
    data = _data(spark, root)
    return quality_ops.orphan_keystats(data.keys(), data.lessons())


def lessons_without_keystats(spark: SparkSession, root: str) -> DataFrame:
    """Stored lessons without key rows."""
    data = _data(spark, root)
    return quality_ops.lessons_without_keystats(data.lessons(), data.keys())


def repair_store(spark: SparkSession, root: str) -> DataFrame:
    """The daily report over stores with lost rows restored and repeated rows removed."""
    store, run = _store(spark, root, "repair_store")
    repaired = repair_plans.repair_store(store, _data(spark, root).exports(), f"{run}/repaired")
    return daily_ops.daily_report(repaired.lessons(), repaired.keys(), TYPIST)


# Streams ----------------------------------------------------------------------


def _stream_path(spark: SparkSession, root: str, name: str) -> str:
    """The table's path as a pattern: file streams take a pattern that matches one file, but no plain file path."""
    path = _data(spark, root).path(name)
    return f"{path[:-1]}[{path[-1]}]"


def streaming_daily_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Daily lesson aggregates kept current over the lesson store read as a stream."""
    work = run_folder(spark, "streaming_daily_lessons")
    return stream_aggs.run_daily_lessons_stream(spark, _stream_path(spark, root, "lesson_log"), work)


def streaming_key_totals(spark: SparkSession, root: str) -> DataFrame:
    """Key totals kept current over the key store read as a stream."""
    work = run_folder(spark, "streaming_key_totals")
    return stream_aggs.run_key_totals_stream(spark, _stream_path(spark, root, "key_log"), work)
