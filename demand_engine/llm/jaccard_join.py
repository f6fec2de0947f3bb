"""Near-duplicate documents: a Jaccard self-join of word shingles by a token-group matrix.

Each document is the set of its distinct five-word shingles; two documents link when the
sets' Jaccard similarity reaches the threshold. The join never compares all documents:

1. Equal sets collapse into one, named by a 64-bit digest.
2. Every set keeps its smallest shingle hashes as a sample. Shingles that occur in one
   sample only cannot be shared, so a set whose remaining sample is too small to reach the
   threshold has no partner and leaves here. In unrelated texts this is nearly all of them.
3. Similar sets are put into one group: that of the most central set they share a rare
   sampled shingle with. Groups are compared inside; large ones are cut into parts that all
   hold the group's most central sets, which join up the parts of one family of copies.
4. The token-group matrix (sampled shingle, group) names other groups that a set might have
   links into. There, and in the parts of its own group a set is not yet linked with, the
   overlap between the set and the union of the group's shingles bounds its overlap with
   any member. Only groups above the bound are opened and compared in full.
5. Links become components.

Links are decided on full sets. The sample can miss a candidate pair only if two linked
sets share unusually few of their smallest hashes, which has a chance below 1e-12 per pair,
less than that of a collision among the 64-bit hashes themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_engine.llm.components import connected_components
from demand_engine.llm.runs import runs_of_equal
from demand_engine.llm.scratch import Scratch
from demand_engine.llm.textarrays import portions, shingle_sets, words
from demand_engine.session import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Hashes kept per set to find candidates.
SAMPLE = 96
#: Most sets, and most shingles, compared in one task at a time.
PART_SETS = 1024
PART_SHINGLES = 2_000_000
#: Central sets that every part of a cut group holds.
HUBS = 8


def least_shared(shingles: int, sample: int, percent: int, chance: float = 1e-12) -> int:
    """How many of two linked sets' ``sample`` smallest hashes are common, but for ``chance``.

    One set has ``shingles`` elements, so the union has at most ``shingles`` / similarity. Its
    smallest hashes are a draw without replacement from the union, and those in the
    intersection belong to both sets' samples.
    """
    union = max(shingles * 100 // percent, sample)
    common = -(-union * percent // 100)
    ways = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    total = 0.0
    for k in range(max(0, sample - (union - common)), sample + 1):
        total += math.exp(ways(common, k) + ways(union - common, sample - k) - ways(union, sample))
        if total > chance:
            return k
    return sample


def needed_in_sample(shingles: Column, sample: int, percent: int) -> Column:
    """``least_shared`` for a column of set sizes, in steps; sets that fit the sample need their whole share."""
    whole = F.ceil(shingles * percent / 100).cast("int")
    found = F.when(shingles * 100 <= sample * percent, whole)
    size = sample * percent // 100
    while size < 1000 * sample:
        size = size * 9 // 8 + 1
        found = found.when(shingles <= size, F.least(whole, F.lit(least_shared(size, sample, percent))))
    return found.otherwise(F.lit(least_shared(1000 * size, sample, percent)))


def document_sets(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, sample) of every row.

    ``text_key`` is a hash of the text; equal sets have equal ``set_id``, null for an empty set.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in portions(batch.column(2)):
                sets = shingle_sets(words(data, offsets), shingle_words)
                least = [s[:sample].view(np.int64) for s in sets]
                stops = np.cumsum([0, *map(len, least)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(row, end - row) for c in batch.columns[:2]),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(set_id, sets), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(least), pa.int64())),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_id", "sample"],
                )

    return keyed(documents).mapInArrow(measure, "doc_id long, text_key long, n_shingles long, set_id long, sample array<long>")


def keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def set_id(shingles: np.ndarray) -> int | None:
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) if len(shingles) else None


def full_sets(documents: DataFrame, chosen: DataFrame, shingle_words: int) -> DataFrame:
    """(set_id, shingles) of the ``chosen`` rows (doc_id, text_key): all hashes, sorted, as bytes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in portions(batch.column(0)):
                sets = shingle_sets(words(data, offsets), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["set_id", "shingles"],
                )

    texts = keyed(documents)
    same = texts["doc_id"].eqNullSafe(chosen["doc_id"]) & (texts["text_key"] == chosen["text_key"])
    return texts.join(chosen, same, "left_semi").select("text").mapInArrow(measure, "set_id long, shingles binary")


def linked_roots(ids: np.ndarray, sets: list[np.ndarray], guest: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id that links lead to among the given sets.

    ``guest`` marks sets that only visit: one whose overlap with the union of the others
    is too small for a link with any of them is left out before sets are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    token = np.concatenate(sets)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    fresh = np.ones(len(token), bool)
    np.not_equal(token[1:], token[:-1], out=fresh[1:])
    column = np.cumsum(fresh) - 1
    if guest.any():
        union = np.bincount(column, weights=~guest[owner]) > 0
        overlap = np.bincount(owner, weights=union[column], minlength=n)
        opened = ~guest | (100 * overlap >= percent * sizes)
        keep = opened[owner]
        column, owner = column[keep], owner[keep]
    shared = np.bincount(column, minlength=1)[column] > 1
    column, owner = column[shared], owner[shared]
    common = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.diff(column, prepend=column[0]) > 0)
        width = max(64, min(8192, (8 << 20) // n))
        cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                matrix = np.zeros((n, width), np.float32)
                matrix[owner[a:b], column[a:b] - k * width] = 1
                rows = np.unique(owner[a:b])
                part = matrix[rows]
                common[np.ix_(rows, rows)] += part @ part.T
    linked = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (common > 0)
    root = ids.copy()
    a, b = np.nonzero(linked)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        if (low == root).all():
            return root
        root = low


def compare_parts(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found inside each (group, part, shift) of ``placed`` rows (set_id, ..., guest)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_equal(batches, 3):
            ids, first = np.unique(rows.column("set_id").to_numpy(), return_index=True)
            if len(ids) > 1:
                hashes = rows.column("shingles").to_pylist()
                roots = linked_roots(
                    ids,
                    [np.frombuffer(hashes[i], np.uint64) for i in first.tolist()],
                    rows.column("guest").to_numpy()[first],
                    percent,
                )
                moved = ids != roots
                if moved.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(roots[moved])], ["a", "b"])

    keys = ["group", "part", "shift"]
    return (
        placed.join(sets, "set_id")
        .select(*keys, "guest", "set_id", "shingles")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "guest")
        .mapInArrow(compare, "a long, b long")
    )


def similar_sets(
    documents: DataFrame, scratch: Scratch, shingle_words: int, percent: int, sample: int, part_sets: int
) -> tuple[DataFrame, DataFrame]:
    """All rows with their sets, and (set_id, first) of every distinct set.

    ``first`` names the row (doc_id, text_key) that comes first in the set's component: the
    one with the smallest doc_id.
    """
    measured = scratch.keep(document_sets(documents, shingle_words, sample), "sets")
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "n_shingles", "sample")
    distinct = measured.where("set_id is not null").groupBy("set_id").agg(F.min(row).alias("row")).select("set_id", "row.*")
    distinct = scratch.keep(distinct, "distinct")

    # Sampled shingles that several sets share, and the sets that have enough of them.
    entries = distinct.select("set_id", "n_shingles", F.explode("sample").alias("token"))
    frequent = entries.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    candidates = (
        entries.join(frequent, "token")
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("shared"))
        .withColumn("needed", needed_in_sample(F.col("n_shingles"), sample, percent))
        .where(F.size("shared") >= F.col("needed"))
        .select(
            "set_id",
            "n_shingles",
            F.aggregate("shared", F.lit(0).cast("long"), lambda s, x: s + x["sets"]).alias("central"),
            F.expr("transform(slice(shared, 1, int(size(shared) - needed + 1)), x -> x.token)").alias("rare"),
        )
    )
    candidates = scratch.keep(candidates, "candidates")

    # Groups of similar sets around central ones.
    rare = candidates.select("set_id", "central", F.explode("rare").alias("token"))
    centres = rare.groupBy("token").agg(F.max(F.struct("central", F.col("set_id").alias("group"))).alias("best"))
    votes = rare.join(centres, "token").groupBy("set_id", "best").agg(F.count(F.lit(1)).alias("votes"))
    grouped = votes.groupBy("set_id").agg(F.max(F.struct("votes", "best")).alias("top")).select(
        F.col("set_id").alias("_member"), F.col("top.best.group").alias("group")
    )
    members = candidates.join(grouped, F.col("set_id") == F.col("_member")).select(
        "set_id", "group", "n_shingles", "central", "rare"
    )
    members = scratch.keep(members, "members")
    per_part = PART_SHINGLES * part_sets // PART_SETS
    groups = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / part_sets, F.sum("n_shingles") / per_part)).cast("int").alias("parts"),
        F.count(F.lit(1)).alias("sets"),
    )
    groups = scratch.keep(groups, "groups")
    chosen = distinct.join(members, "set_id", "left_semi").select("doc_id", "text_key")
    sets = scratch.keep(full_sets(documents, chosen, shingle_words), "shingles")

    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    placed = members.join(groups.where("sets > 1"), "group").select("set_id", "group", "central", "parts", part.alias("part"))
    best = (
        placed.where("parts > 1")
        .groupBy("group", "part", "parts")
        .agg(F.max(F.struct("central", "set_id")).alias("best"))
        .withColumn("_place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("best"))))
        .where(F.col("_place") <= HUBS)
    )
    hubs = best.select(F.col("best.set_id").alias("set_id"), "group", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    inside = placed.select("set_id", "group", "part").union(hubs).select("*", F.lit(0).alias("shift"), F.lit(False).alias("guest"))
    links = scratch.keep(compare_parts(inside, sets, percent), "links-inside")
    found = connected_components(links, scratch, "inside")

    # Sets that the matrix sends to groups, or to parts of their own, where they are not yet linked.
    named = members.join(found, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "group", "n_shingles", "central", "rare", F.coalesce("component", "set_id").alias("component")
    )
    named = scratch.keep(named, "named")
    state = named.groupBy(F.col("group").alias("host")).agg(
        F.min("component").alias("_low"), F.max("component").alias("_high")
    )
    centre = named.groupBy(F.col("group").alias("host")).agg(
        F.max_by("component", F.struct("central", "set_id")).alias("_main")
    )
    entry = named.select("set_id", "group", "n_shingles", "component", F.explode("rare").alias("token"))
    matrix = entry.groupBy("token", F.col("group").alias("host")).agg(
        F.min("n_shingles").alias("_least"), F.max("n_shingles").alias("_most")
    )
    across = (
        entry.join(matrix, "token")
        .where("host > group")
        .where((F.col("n_shingles") * 100 >= F.col("_least") * percent) & (F.col("_most") * 100 >= F.col("n_shingles") * percent))
        .select("set_id", "component", "host")
        .distinct()
        .join(state, "host")
        .where((F.col("_low") != F.col("_high")) | (F.col("_low") != F.col("component")))
        .select("set_id", "host")
    )
    own = (
        named.withColumnRenamed("group", "host")
        .join(groups.where("parts > 1").select(F.col("group").alias("host")), "host")
        .join(centre, "host")
        .where(F.col("component") != F.col("_main"))
        .select("set_id", "host")
    )
    visits = scratch.keep(across.union(own).distinct(), "visits")
    if visits.limit(1).count():
        hosts = visits.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / part_sets).cast("int").alias("shifts"))
        opened = groups.join(hosts, F.col("group") == F.col("host")).select("host", "parts", "shifts")
        guests = (
            visits.join(opened, "host")
            .select(
                "set_id",
                F.col("host").alias("group"),
                F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                F.pmod(F.xxhash64("set_id"), F.col("shifts")).cast("int").alias("shift"),
            )
            .withColumn("guest", F.lit(True))
        )
        residents = (
            members.select("set_id", F.col("group").alias("host"))
            .join(opened, "host")
            .select(
                "set_id", F.col("host").alias("group"), part.alias("part"), F.explode(F.expr("sequence(0, shifts - 1)")).alias("shift")
            )
            .withColumn("guest", F.lit(False))
        )
        more = scratch.keep(compare_parts(residents.union(guests), sets, percent), "links-across")
        found = connected_components(links.union(more), scratch, "all")

    firsts = distinct.select("set_id", F.struct("unnamed", "doc_id", "text_key").alias("first"))
    linked = found.join(firsts, found["node"] == firsts["set_id"]).select("node", "component", "first")
    least = linked.groupBy(F.col("component").alias("_of")).agg(F.min("first").alias("_least"))
    moved = linked.join(least, linked["component"] == least["_of"]).select("node", "_least")
    return measured, firsts.join(moved, firsts["set_id"] == moved["node"], "left").select(
        F.col("set_id").alias("_set"), F.coalesce("_least", "first").alias("first")
    )


def jaccard_components(
    documents: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    sample: int = SAMPLE,
    part_sets: int = PART_SETS,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_key, is_first) of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own if there is
    none. Null and empty texts, and texts without words, have no shingles and no links.
    Rows are compared by their texts alone: those that repeat a doc_id, or have none, link
    like any others, and a component of rows without doc_id has a null ``component_id``.
    ``is_first`` marks the row that stands for its component; rows equal in doc_id and
    ``text_key``, a hash of the text, are marked alike. Other columns are ignored.
    """
    measured, classes = similar_sets(documents, scratch, shingle_words, percent, sample, part_sets)
    joined = measured.drop("sample").join(classes, F.col("set_id") == F.col("_set"), "left")
    own = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("_set").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "text_key",
        (F.col("_set").isNull() | own).alias("is_first"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-equal documents for every row of ``documents``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return jaccard_components(documents, Scratch(spark, "near-duplicates"))


def first_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without near copies: of each component the row with the smallest doc_id stays.

    Of rows that repeat both doc_id and text one stays. Texts without words all stay.
    """
    scratch = Scratch(spark, "first-of-each-group")
    found = scratch.keep(jaccard_components(documents, scratch), "found")
    key = ["doc_id", "text_key"]
    again = found.where("is_first and n_shingles > 0").groupBy(key).count().where("count > 1").select(key)
    again = scratch.keep(again, "repeated-rows")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_text"))

    def matched(chosen: DataFrame, how: str) -> DataFrame:
        return rows.join(chosen, rows["_id"].eqNullSafe(chosen["doc_id"]) & (rows["_text"] == chosen["text_key"]), how)

    kept = matched(found.where("not is_first").select(key).union(again), "left_anti")
    if again.limit(1).count():
        kept = kept.union(matched(again, "left_semi").dropDuplicates(["_id", "_text"]))
    return kept.select("row.*")
