"""How the vocabulary of each source departs from that of its language and of the other sources.

Shares are whole billionths and all results whole numbers, so they don't depend on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.llm.frequent_terms import frequent_term_counts
from typewise.llm.staging import Stage

# Cells (terms x sources) that are compared at once.
BLOCK_CELLS = 1 << 18


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term with `n` of `total` occurrences among `terms` terms, in billionths."""
    return F.expr(f"1 + (1000000000 * (decimal({n}) + 2)) div (decimal({total}) + 2 * decimal({terms}))")


def _pair_sums(terms: DataFrame, groups: pa.Table) -> DataFrame:
    """For each two sources of a lang the sum of their differences over all rows of `terms`.

    `terms` has lang and the shares (place, p) of the sources that use the term. `groups` lists the sources
    of each lang in the order of `place` with their share of a term that they don't use.
    """
    langs: dict[str, tuple[list[str], np.ndarray]] = {}
    for row in groups.to_pylist():
        names, unused = langs.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        unused.append(row["unused"])

    def sums(lang: str, terms: pa.Array) -> np.ndarray:
        unused = np.array(langs[lang][1], np.int64)
        total = np.zeros((len(unused), len(unused)), np.int64)
        step = max(1, BLOCK_CELLS // len(unused))
        for first in range(0, len(terms), step):
            used = terms.slice(first, step)
            shares = np.tile(unused, (len(used), 1))
            values = used.flatten()
            at = np.repeat(np.arange(len(used)), np.asarray(used.value_lengths()))
            shares[at, np.asarray(values.field("place"))] = np.asarray(values.field("p"))
            for k in range(len(unused)):
                one = shares[:, k : k + 1]
                total[k] += ((shares - one) ** 2 // (shares + one)).sum(axis=0)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            for code, lang in enumerate(encoded.dictionary.to_pylist()):
                terms = batch["used"].filter(pa.array(np.asarray(encoded.indices) == code)).drop_null()
                totals[lang] = totals.get(lang, 0) + sums(lang, terms)
        for lang, total in totals.items():
            names = pa.array(langs[lang][0], pa.string())
            for k, name in enumerate(langs[lang][0]):
                others = pa.array(np.arange(len(names)) != k)
                item = names.filter(others)
                columns = [pa.array([lang] * len(item), pa.string()), pa.array([name] * len(item), pa.string()), item]
                yield pa.record_batch([*columns, pa.array(total[k]).filter(others)], ["lang", "source", "item", "value"])

    found = terms.mapInArrow(run, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, stage: Stage, least: int = 10, top: int = 10) -> DataFrame:
    """What sets each source apart from its language, and how far it is from each other source.

    `docs` has lang, source, text and any other columns; nulls count as ''. A language keeps the terms
    (see `frequent_term_counts`) that `least` or more of its documents hold. Each source and each language
    as a whole has a smoothed share p of every kept term, and two shares differ by (p - q)^2 / (p + q),
    rounded down. Columns: lang, source, part, item, value, rank.

    - part `pair`: item is another source of the language, value the sum of the differences over all terms;
    - part `term`: item is a term that the source uses more than its language does, value the difference,
      for the `top` largest.

    Equal values are ranked by item. A source without terms has pairs, too. Besides a row for each source
    and language nothing reaches the driver; a task's memory grows with the square of a language's sources,
    as the result does.
    """
    docs = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = stage(frequent_term_counts(docs, least))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least)
    used = stage(counts.select("lang", "source", "term", "n").join(kept.select("lang", "term", "lang_n"), ["lang", "term"]))

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "lang_total", "terms"]).withColumn("place", place)
    unused = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0)
    groups = stage(groups.withColumn("unused", unused))

    shares = used.join(F.broadcast(groups), ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "place",
        _share("n", "total", "terms").alias("p"),
        _share("lang_n", "lang_total", "terms").alias("q"),
    )
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("used")).drop("term")
    # A row without terms for each language, so that its pairs are there even if it keeps no term.
    every_lang = groups.select("lang", F.expr("cast(null as array<struct<place int, p bigint>>)").alias("used")).distinct()
    listed = groups.select("lang", "source", "unused").orderBy("lang", "place").toArrow()
    pairs = _pair_sums(by_term.unionByName(every_lang), listed)

    value = F.expr("(p - q) * (p - q) div (p + q)")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")),
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
