"""Join of documents whose sets of word shingles are nearly equal, and the groups they form.

How the join stays exact without comparing all pairs:

1. Documents with the same set are one set, named by its smallest document.
2. Every set is cut into parts by shingle hash. Two sets that are similar enough differ in fewer
   shingles than there are parts, so at least one part is equal. Index lists keyed by whole parts
   therefore bring every similar pair together, while a phrase that many documents share doesn't
   make a long list: the rest of a part would have to be equal as well.
3. Similar sets share several lists. A set that meets others in fewer lists than that, such as one that
   has only a passage in common with them, is similar to none and leaves all lists. Pairs that share half
   of the lists they need as short ones are compared. All other similar pairs share so many long lists that
   each set can leave its longest ones and still meet the other in the shortest that they share.
4. In each long list the set of the smallest document is the leader. Only the leader is compared with the
   whole sets of the others; what remains is derived from these answers. Sets linked with the leader are linked
   through it. For the others it is enough to compare their differences from the leader, which are
   short for similar sets, in blocks ordered by length; blocks whose lengths lie too far apart to
   hold a link are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.llm.components import connected_components
from typewise.llm.marks import is_marked, marks_of
from typewise.llm.staging import Stage
from typewise.llm.words import NOT_SPACE, Words, list_column, list_rows, mix, run_hashes, word_chunks

# Sets that are compared with each other in one task; larger groups are split into pairs of blocks.
BLOCK_SETS = 2048
# All pairs of a list of this length or less are looked at; in longer lists the leader stands for them.
SHORT_LIST = 16
# Pairs that are compared in one task.
CELL_PAIRS = 4096


def _shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct shingle hashes; a shorter row is one shingle, an empty one none."""
    hashes = words.hashes()
    firsts = words.windows(size)
    shingles = run_hashes(hashes, firsts, firsts + size)
    ends = np.searchsorted(firsts, words.bounds)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = run_hashes(hashes, words.bounds[short], words.bounds[short + 1])
    sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    for row, value in zip(short, whole, strict=True):
        sets[row] = np.array([value], np.uint64)
    return sets


@cache
def _size_classes(percent: int) -> tuple[list[int], list[int], list[int]]:
    """Smallest set size, number of parts and number of spare parts of each class of sizes.

    A set can only be similar to sets of its own class and of the neighbouring ones. Spare parts
    make sure that the equal parts of a similar pair aren't all empty, except for sets with more
    empty parts than spare ones.
    """
    lows, parts, spare = [1], [], []
    while lows[-1] < 1 << 40:
        low = lows[-1]
        lows.append(max(low + 1, ceil(low * (100 / percent) ** 3)))
        differing = (100 - percent) * 2 * (lows[-1] - 1) // (100 + percent)
        extra = 0
        for _ in range(10 if differing else 0):
            count = differing + 1 + extra
            extra = int(1.5 * count * exp(-low / count) + 2)
        parts.append(differing + 1 + extra)
        spare.append(extra)
    return lows, parts, spare


def _part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the index lists that a set stands in: one for each part, in each class of sizes.

    With each key stands in how many lists a similar set meets this one at least.
    """
    lows, parts, spare = _size_classes(percent)
    own = int(np.searchsorted(lows, len(shingles), "right")) - 1
    keys, needs = [], []
    for level in (own, own + 1):
        if level > own and len(shingles) * 100 // percent < lows[level]:
            continue
        count = parts[level]
        part = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        part = part[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(shingles[order] + np.uint64(level)), first)
        used = part[first]
        need = max(spare[level] + 1 - count + len(used), 1)
        if count - len(used) > spare[level]:
            empty = np.setdiff1d(np.arange(count), used)
            used = np.concatenate([used, empty])
            sums = np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        keys.append(mix(sums ^ mix((used * 1024 + level + 1).astype(np.uint64))))
        needs.append(np.full(len(used), min(need, 100), np.int8))
    return np.concatenate(keys), np.concatenate(needs)


def _summaries(size: int, percent: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in word_chunks(batch.column(1), NOT_SPACE, lower=True):
                sets = _shingle_sets(words, size)
                keys, needs = zip(*[_part_keys(x, percent) if len(x) else (x, x.astype(np.int8)) for x in sets], strict=True)
                lengths = np.array([len(x) for x in keys])
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
                        list_column(np.concatenate(keys).view(np.int64), lengths),
                        list_column(np.concatenate(needs), lengths),
                    ],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "keys", "needs"],
                )

    return summarise


def _whole_sets(size: int, marks: np.ndarray):
    """From (doc_id, text, hash of the id): the sets of the documents with a mark."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(marks, np.asarray(batch.column(2)).view(np.uint64))))
            for row, end, words in word_chunks(batch.column(1), NOT_SPACE, lower=True):
                sets = _shingle_sets(words, size)
                values = list_column(np.concatenate(sets).view(np.int64), np.array([len(x) for x in sets]))
                yield pa.record_batch([batch.column(0).slice(row, end - row), values], ["id", "shingles"])

    return sets_of


def _marked(marks: np.ndarray):
    """From rows of a hash and three more columns: these three where the hash has a mark."""

    def lists_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(marks, np.asarray(batch.column(0)).view(np.uint64)))).select([1, 2, 3])

    return lists_of


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, doc_id, need) in that order: the rows of the lists that hold two sets or more."""
    last, shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if last:
            batch = pa.concat_batches([last, batch])
        keys = np.asarray(batch.column(0))
        same = keys[1:] == keys[:-1]
        with_earlier = np.concatenate([[shared], same])
        yield batch.slice(0, len(same)).filter(pa.array(with_earlier[:-1] | same))
        last, shared = batch.slice(len(same)), bool(with_earlier[-1])
    if shared:
        yield last


def _in_list_order(lists: DataFrame) -> DataFrame:
    return lists.repartition("key").sortWithinPartitions("key", "doc_id")


def _without_longest_lists(lists: DataFrame) -> DataFrame:
    """Rows (key, doc_id, need) without the longest long lists of each set, half as many as its need.

    The other half remains as the need of short lists. One long list in common is enough for a pair,
    also if the list becomes short. Ties go by key, so that all sets agree which of two lists is longer.
    """
    length = F.count("*").over(Window.partitionBy("key"))
    longest_first = Window.partitionBy("doc_id", "need").orderBy(F.desc("length"), F.desc("key"))
    is_long = F.col("length") > SHORT_LIST
    need = F.when(is_long, 1).otherwise(F.ceil(F.col("need") / 2)).cast("tinyint")
    return (
        lists.withColumn("length", length)
        .withColumn("place", F.row_number().over(longest_first))
        .where(~is_long | (F.col("place") > F.floor(F.col("need") / 2)))
        .select("key", "doc_id", need.alias("need"))
    )


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, doc_id, need) in that order: all pairs of each short list, with the lists they have to share.

    Of a long list each set comes with the leader only, as a pair marked `led`. The last list of a batch
    waits for the next one while it is short; of a long one the leader is kept.
    """

    def pairs(keys, ids, needs, long_key) -> pa.RecordBatch:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        size = np.diff(np.append(first, len(keys)))[group]
        led = (size > SHORT_LIST) | (keys == long_key if long_key is not None else False)
        leader = ids[first][group]
        rest = led & (leader != ids)
        found = [(leader[rest], ids[rest], np.ones(rest.sum(), np.int8), np.ones(rest.sum(), bool))]
        for step in range(1, SHORT_LIST):
            at = np.flatnonzero((keys[step:] == keys[:-step]) & ~led[step:])
            need = np.maximum(needs[at], needs[at + step])
            found.append((ids[at], ids[at + step], need, np.zeros(len(at), bool)))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["leader", "member", "need", "led"])

    held, long_key = None, None
    for batch in batches:
        rows = [np.asarray(x) for x in batch.columns]
        if held:
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        if not len(rows[0]):
            continue
        start = int(np.searchsorted(rows[0], rows[0][-1]))
        if len(rows[0]) - start > SHORT_LIST or rows[0][-1] == long_key:
            yield pairs(*rows, long_key)
            long_key, held = rows[0][-1], [x[start : start + 1] for x in rows]
        else:
            if start:
                yield pairs(*(x[:start] for x in rows), long_key)
            long_key, held = None, [x[start:] for x in rows]
    if held:
        yield pairs(*held, long_key)


def _compare_with_leader(percent: int):
    """From a cell's pairs and the sets they need: each pair's answer and what its sets differ in."""

    def compare(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        ids = np.asarray(sets.column("id"))
        values, bounds = list_rows(sets.column("shingles").combine_chunks())
        order = np.argsort(ids)
        one, other = (order[np.searchsorted(ids, np.asarray(pairs.column(x)), sorter=order)] for x in ("member", "leader"))
        gaps = [
            np.setxor1d(values[bounds[a] : bounds[a + 1]], values[bounds[b] : bounds[b + 1]], assume_unique=True)
            for a, b in zip(one, other, strict=True)
        ]
        sizes, lengths = np.diff(bounds), np.array([len(x) for x in gaps], np.int64)
        linked = lengths * (100 + percent) <= (100 - percent) * (sizes[one] + sizes[other])
        led = np.asarray(pairs.column("led"))
        kept = [x for x, keep in zip(gaps, led, strict=True) if keep]
        return pa.table(
            {
                "leader": pairs.column("leader"),
                "member": pairs.column("member"),
                "size": pa.array(sizes[one]),
                "linked": pa.array(linked),
                "led": pairs.column("led"),
                "gap": list_column(np.concatenate([*kept, np.zeros(0, np.int64)]), lengths * led),
            }
        )

    return compare


def _links_beside_leader(ids, sizes, linked, gaps, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of one leader of which at least one isn't linked with the leader.

    Two sets differ exactly where their differences from the leader differ. Returned is a
    spanning set of the links: each member with the smallest one it is connected to.
    """
    if linked.all():
        return ids[:0], ids[:0]
    lengths = np.array([len(x) for x in gaps])
    order = np.argsort(lengths, kind="stable")
    ids, sizes, linked, lengths = ids[order], sizes[order], linked[order], lengths[order]
    rows = np.repeat(np.arange(len(ids)), lengths)
    _, column, uses = np.unique(np.concatenate([gaps[i] for i in order]), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    rank = np.cumsum(uses > 1) - 1
    rows, column = rows[shared], rank[column[shared]]
    most = (100 - percent) * 2 * sizes.max() // (100 + percent)
    label = np.arange(len(ids))
    sources, targets = [], []
    open_rows = np.flatnonzero(~linked)
    for start in range(0, len(open_rows), 256):
        block = open_rows[start : start + 256]
        low = np.searchsorted(lengths, lengths[block[0]] - most)
        high = np.searchsorted(lengths, lengths[block[-1]] + most, "right")
        common = np.zeros((len(block), high - low), np.float32)
        for left in range(0, int(column.max(initial=-1)) + 1, 4096):
            use = (column >= left) & (column < left + 4096) & (rows >= low) & (rows < high)
            table = np.zeros((high - low, 4096), np.float32)
            table[rows[use] - low, column[use] - left] = 1
            common += table[block - low] @ table.T
        apart = lengths[block, None] + lengths[None, low:high] - 2 * common.astype(np.int64)
        close = apart * (100 + percent) <= (100 - percent) * (sizes[block, None] + sizes[None, low:high])
        a, b = np.nonzero(close)
        sources.append(block[a])
        targets.append(b + low)
    source, target = np.concatenate(sources), np.concatenate(targets)
    while True:
        before = label.copy()
        least = np.minimum(label[source], label[target])
        np.minimum.at(label, source, least)
        np.minimum.at(label, target, least)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _derive_links(percent: int):
    """From rows ordered by (leader, low, high): the links beside the leader of every group."""

    def finish(rows: pa.Table) -> pa.RecordBatch:
        gaps, bounds = list_rows(rows.column("gap").combine_chunks())
        columns = (np.asarray(rows.column(x)) for x in ("member", "size", "linked"))
        split = [gaps[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        a, b = _links_beside_leader(*columns, split, percent)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        held_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([np.asarray(batch.column(x)) for x in ("leader", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                key = tuple(keys[:, a])
                if held and key != held_key:
                    yield finish(pa.Table.from_batches(held))
                    held = []
                held_key = key
                held.append(batch.slice(a, b - a))
        if held:
            yield finish(pa.Table.from_batches(held))

    return derive


def similar_set_groups(docs: DataFrame, stage: Stage, words: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    A document's set holds its distinct shingles of `words` lower-cased words; a shorter text is one
    shingle. Two documents are linked when their common shingles make up `percent` percent or more of
    their joint ones. component_id is the smallest doc_id that links lead to. A null text, an empty one
    or one of only white space has no shingles and stands alone. Other columns of `docs` are ignored;
    doc_id has to be unique and not null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stage(
        docs.mapInArrow(
            _summaries(words, percent), "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>, needs array<tinyint>"
        )
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    distinct = stage(summary.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("set_id")))
    # One document stands for each set. A few others share its mark; they are linked with it like any similar set.
    marks = marks_of(distinct.select(F.xxhash64("set_id").alias("hash")))
    lists = (
        summary.select(F.xxhash64("doc_id"), "doc_id", "keys", "needs")
        .mapInArrow(_marked(marks), "doc_id long, keys array<long>, needs array<tinyint>")
        .select(F.explode(F.arrays_zip("keys", "needs")).alias("x"), "doc_id")
        .select(F.col("x.keys").alias("key"), "doc_id", F.col("x.needs").alias("need"))
    )
    list_schema = "key long, doc_id long, need tinyint"
    shared = stage(_in_list_order(lists).mapInArrow(_shared_lists, list_schema))
    # The lists' keys are by far the largest table and have served their purpose.
    numbered = stage(summary.select("doc_id", *same))
    stage.free(summary)
    # A set has one need in each class of sizes; where both are equal, its lists count together, which keeps more.
    often = stage(shared.groupBy("doc_id", "need").agg(F.count("*").alias("met")).where("met >= need"))
    member = F.xxhash64("doc_id", "need")
    marks = marks_of(often.select(member.alias("hash")))
    lists = shared.select(member, "key", "doc_id", "need").mapInArrow(_marked(marks), list_schema)
    pairs = stage(
        _in_list_order(_without_longest_lists(lists))
        .mapInArrow(_list_pairs, "leader long, member long, need tinyint, led boolean")
        .groupBy("leader", "member")
        .agg(F.count_if(~F.col("led")).alias("shared"), F.min("need").alias("need"), F.bool_or("led").alias("led"))
        .where("led or shared >= need")
        .select("leader", "member", "led")
    )
    stage.free(shared)

    # Leaders that are members of the same list mostly share their members. They are dealt to the same
    # cell, to which each set travels once; groups of any size are spread over many cells.
    above = pairs.groupBy("member").agg(F.min("leader").alias("root")).select(F.col("member").alias("leader"), "root")
    rooted = stage(pairs.join(above, "leader", "left").select("leader", "member", "led", F.coalesce("root", "leader").alias("root")))
    parts = rooted.groupBy("root").agg(F.ceil(F.count("*") / CELL_PAIRS).alias("parts"))
    cells = rooted.count() // CELL_PAIRS + 1
    cell = F.expr(f"pmod(xxhash64(root, pmod(xxhash64(member), parts)), {cells})").alias("cell")
    placed = stage(rooted.join(parts, "root").select("leader", "member", "led", cell))
    needed = stage(placed.select("cell", "member").union(placed.select("cell", "leader")).distinct().toDF("cell", "id"))
    # The join with `needed` drops the few other documents that share a mark; no text is shuffled.
    marks = marks_of(needed.select(F.xxhash64("id").alias("hash")))
    sets = docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(_whole_sets(words, marks), "id long, shingles array<long>")
    compared = stage(
        placed.groupBy("cell")
        .cogroup(needed.join(sets, "id").select("cell", "id", "shingles").groupBy("cell"))
        .applyInArrow(_compare_with_leader(percent), "leader long, member long, size long, linked boolean, led boolean, gap array<long>")
    )

    groups = compared.where("led").groupBy("leader").agg(F.count("*").alias("n"), F.bool_and("linked").alias("all_linked"))
    open_groups = stage(
        groups.where("n > 1 and not all_linked").select("leader", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    )
    grouped = (
        compared.where("led").join(open_groups, "leader")
        .withColumn("block", F.expr("pmod(xxhash64(member), blocks)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("leader", "low", "high", "member", "size", "linked", "gap")
        .repartition("leader", "low", "high")
        .sortWithinPartitions("leader", "low", "high")
    )
    links = (
        compared.where("linked")
        .select(F.col("leader").alias("a"), F.col("member").alias("b"))
        .union(grouped.mapInArrow(_derive_links(percent), "a long, b long"))
    )
    components = connected_components(links, stage)
    named = stage(
        distinct.join(components, distinct.set_id == components.node, "left").select(
            *same, F.coalesce("component", "set_id").alias("component_id")
        )
    )
    return (
        numbered.join(named, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
