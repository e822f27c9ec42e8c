"""Per-key aggregates, the weakness score and the weak-key list.

The key report is one aggregation of the key rows grouped by (by, key): the
totals and the least latency on misses are computed together, so attaching
the latter needs no join. The median and the 95th percentile used by the
score are exact and taken per typist over the typist's aggregated keys with
window functions; a window partition holds one row per distinct key of a
typist, so its size is bounded by the keyboard, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions import clip_unit, keystrokes, miss_rate, rarity_penalty

TYPIST: tuple[str, ...] = ("user_id",)

# Weights of the weakness score: miss rate, normalised latency, rarity.
MISS_RATE_WEIGHT = 0.6
LATENCY_WEIGHT = 0.3
RARITY_WEIGHT = 0.1
# Percentile of the imputed latencies that scales latency into [0, 1].
LATENCY_SCALE_PERCENTILE = 0.95

# Timestamps as imports store them, such as 2021-01-02T14:04:40.000Z: their order is that of their digits.
USUAL_TIMESTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
TIMESTAMP_DIGITS = r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})"

# Defaults of the weak-key list.
MIN_ATTEMPTS = 200
TOP_N = 20

REPORT_COLUMNS = (
    "key",
    "attempts",
    "errors",
    "avg_latency",
    "last_timestamp",
    "ttke",
    "miss_rate",
    "weak_score",
)


def _typist_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def is_valid_key(key: str | Column = "key") -> Column:
    """A usable key: not NULL and not empty. Never trimmed, so ' ' and tab are keys."""
    key = F.col(key) if isinstance(key, str) else key
    return key.isNotNull() & (key != "")


def valid_keys(keys: DataFrame) -> DataFrame:
    """Key rows with a usable key."""
    return keys.where(is_valid_key())


def missed_entries(keys: DataFrame) -> DataFrame:
    """Key rows with at least one miss; a NULL miss count is not a miss."""
    return keys.where(F.col("missCount") > 0)


def key_state(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Mergeable per-key totals of the valid key rows.

    Columns: *by, key, attempts, errors, latency_sum, latency_count,
    last_timestamp, ttke. Two states of disjoint key rows merge exactly with
    `merge_key_states`, so a stored state can absorb a new import batch
    without rereading older rows.

    Spark sorts the rows of a task to find the greatest text, but not the greatest number. Usual
    timestamps are therefore compared as numbers; rows with any other one have groups of
    their own at first, and merging the groups compares the few remaining timestamps as texts. A stream
    can be grouped only once, so there each row is a state of its own and the states are merged.
    """
    missed = F.col("missCount") > 0
    time = F.col("timeStamp")
    if keys.isStreaming:
        rows = valid_keys(keys).select(
            *by,
            "key",
            keystrokes().alias("attempts"),
            F.col("missCount").alias("errors"),
            F.col("timeToType_ms").alias("latency_sum"),
            F.isnotnull("timeToType_ms").cast("long").alias("latency_count"),
            time.alias("last_timestamp"),
            F.when(missed, F.col("timeToType_ms")).alias("ttke"),
        )
        return merge_key_states([rows], by)
    usual = F.coalesce(time.rlike(USUAL_TIMESTAMP), F.lit(False))
    digits = F.when(usual, F.translate(time, "-T:.Z", "").cast("long"))
    text = F.regexp_replace(F.lpad(F.col("digits").cast("string"), 17, "0"), TIMESTAMP_DIGITS, "$1-$2-$3T$4:$5:$6.$7Z")
    groups = (
        valid_keys(keys)
        .groupBy(*by, "key", F.when(~usual, time).alias("other_timestamp"))
        .agg(
            F.sum(keystrokes()).alias("attempts"),
            F.sum("missCount").alias("errors"),
            F.sum("timeToType_ms").alias("latency_sum"),
            F.count("timeToType_ms").alias("latency_count"),
            F.max(digits).alias("digits"),
            F.min(F.when(missed, F.col("timeToType_ms"))).alias("ttke"),
        )
        .withColumn("last_timestamp", F.coalesce("other_timestamp", text))
        .drop("other_timestamp", "digits")
    )
    return merge_key_states([groups], by)


def merge_key_states(states: Sequence[DataFrame], by: Sequence[str] = TYPIST) -> DataFrame:
    """One state from several states of disjoint key rows (sums add, extremes combine)."""
    union = states[0]
    for state in states[1:]:
        union = union.unionByName(state)
    return union.groupBy(*by, "key").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("errors").alias("errors"),
        F.sum("latency_sum").alias("latency_sum"),
        F.sum("latency_count").alias("latency_count"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.min("ttke").alias("ttke"),
    )


def summary_from_state(state: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Key totals and least latency on misses from a state; the mean latency is sum / count."""
    count = F.col("latency_count")
    return state.select(
        *by,
        "key",
        "attempts",
        "errors",
        F.when(count > 0, F.col("latency_sum") / count).alias("avg_latency"),
        "last_timestamp",
        "ttke",
    )


def key_totals(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per (by, valid key): attempts, misses, mean latency and last timestamp.

    attempts sums hits plus misses, so a row with a NULL hit count adds nothing
    to it while its misses still count in errors.
    """
    return summary_from_state(key_state(keys, by), by).drop("ttke")


def key_ttke(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per (by, valid key) with a missed row: the least latency among the missed rows."""
    return (
        missed_entries(valid_keys(keys))
        .groupBy(*by, "key")
        .agg(F.min("timeToType_ms").alias("ttke"))
    )


def key_summary(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Key totals with the least latency on misses attached (NULL for keys never missed)."""
    return summary_from_state(key_state(keys, by), by)


def impute_latency(totals: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Add `lat`: avg_latency, or the median of the typist's non-null avg_latency where NULL."""
    median = F.median("avg_latency").over(_typist_window(by))
    return totals.withColumn("lat", F.coalesce(F.col("avg_latency"), median))


def add_latency_p95(imputed: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Add `p95`: exact interpolated 95th percentile of the typist's `lat`, 1.0 if <= 0."""
    raw = F.percentile("lat", LATENCY_SCALE_PERCENTILE).over(_typist_window(by))
    return imputed.withColumn("p95", raw).withColumn(
        "p95", F.when(F.col("p95") <= 0, F.lit(1.0)).otherwise(F.col("p95"))
    )


def score_keys(summary: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Add miss_rate and the weakness score with every intermediate term.

    weak_score = 0.6 * clip(miss_rate) + 0.3 * clip(lat / p95) + 0.1 * rarity,
    clipping to [0, 1] and keeping NULL. Adds lat, p95, norm_latency,
    rarity_penalty, miss_rate and weak_score.
    """
    scored = add_latency_p95(impute_latency(summary, by), by)
    return (
        scored.withColumn("miss_rate", miss_rate())
        .withColumn("norm_latency", clip_unit(F.col("lat") / F.col("p95")))
        .withColumn("rarity_penalty", rarity_penalty())
        .withColumn(
            "weak_score",
            F.lit(MISS_RATE_WEIGHT) * clip_unit("miss_rate")
            + F.lit(LATENCY_WEIGHT) * F.col("norm_latency")
            + F.lit(RARITY_WEIGHT) * F.col("rarity_penalty"),
        )
    )


def sort_by_key(report: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Key rows in typist and key order; keys compare by code point (UTF-8 bytes)."""
    return report.orderBy(*by, "key")


def report_from_state(state: DataFrame, by: Sequence[str] = TYPIST, sort: bool = True) -> DataFrame:
    """The key report from a key state (see `key_report`)."""
    by = list(by)
    summary = summary_from_state(state, by)
    if by:
        # Range partitioning on the typist serves the per-typist windows and the
        # final (typist, key) order with a single exchange of aggregated rows.
        summary = summary.repartitionByRange(*by).sortWithinPartitions(*by, "key")
    report = score_keys(summary, by)
    if sort:
        report = sort_by_key(report, by)
    return report.select(*by, *REPORT_COLUMNS)


def key_report(keys: DataFrame, by: Sequence[str] = TYPIST, sort: bool = True) -> DataFrame:
    """The key report: totals, mean latency, least latency on misses, miss rate, weak score.

    Columns: *by, key, attempts, errors, avg_latency, last_timestamp, ttke,
    miss_rate, weak_score; sorted by typist and key (code-point order) when `sort`.
    """
    return report_from_state(key_state(keys, by), by, sort)


def practised_keys(report: DataFrame, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Keys with at least `min_attempts` attempts; NULL attempts never qualify."""
    return report.where(F.col("attempts") >= min_attempts)


def weak_keys(
    report: DataFrame,
    by: Sequence[str] = TYPIST,
    min_attempts: int = MIN_ATTEMPTS,
    top_n: int = TOP_N,
) -> DataFrame:
    """Per typist, the `top_n` practised keys with the highest weak score.

    Ties go by key in code-point order; NULL scores rank last. Scores stay
    those computed over all of the typist's keys, rare ones included.
    """
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, got {top_n}")
    by = list(by)
    eligible = practised_keys(report, min_attempts)
    rank_order = [F.col("weak_score").desc_nulls_last(), F.col("key").asc()]
    if not by:
        return eligible.orderBy(*rank_order).limit(top_n)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*rank_order))
    return (
        eligible.withColumn("_rank", rank)
        .where(F.col("_rank") <= top_n)
        .orderBy(*by, "_rank")
        .drop("_rank")
    )
