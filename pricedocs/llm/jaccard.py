"""Exact Jaccard join of documents on word shingles, by count vectors in an R-tree.

A document is the set of its distinct word shingles. Hashing shingles into groups turns
a set into a point of group counts, and two sets share at most the sum, over the groups, of
the smaller count. The index keeps points in boxes and applies that bound to the boxes' upper
corners first, then to the points, and only pairs that pass are compared shingle by shingle.

One tree over all points can be neither built nor searched in parallel without repeating most
points, so the points are dealt into cells first, and no link is lost by it. All shingles have one
order, from rare to common. A similar set holds most of a set's shingles, so the first one that
both hold stands near the start of each: a set is dealt only under its first few shingles, and each
of those is a cell. What stands before it in either set is not shared, which bounds the overlap once
more. The order comes from a table of counts that has one size however large the corpus is. A larger
corpus only makes it coarser, and any order gives the same links.

A large family of near copies shares its cells, so each member is compared with one other member
first; the tree then only looks for links between what is still apart.

Equal sets are one point, however many documents have them. Texts with fewer words than a
shingle are one shingle; null texts and texts without words have none and link with nothing. Repeated
rows and documents without an id take part like any others, and null is the least id only
where a group has no other.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pricedocs.llm.batches import prepare_session
from pricedocs.llm.components import connected_components
from pricedocs.llm.hashing import ASCII_LOWER, mix, shingle_hashes, word_hashes


class Likeness(NamedTuple):
    """Words of a shingle, and the least Jaccard similarity of linked sets in percent."""

    words: int
    percent: int


# Groups are reported for close copies; a corpus also loses copies with up to a fifth of other text.
GROUPED = Likeness(4, 85)
DEDUPLICATED = Likeness(5, 80)
DIMENSIONS = 16
# Ranges of hash values whose shingles are counted together, as a power of two, and the pieces
# in which the tasks' counts are added up.
COUNTED_BITS = 18
COUNTED_PIECES = 64
# Words of 64 bits in a set's parities, one bit for each of as many groups of shingles.
PARITY_WORDS = 16
# Up to this many set ids (some 40 MB), they are sent to the texts rather than the reverse.
SMALL_ID_COUNT = 400_000


def shingles(text: str | None, size: int) -> np.ndarray:
    words = word_hashes((text or "").encode("utf-8", "replace").translate(ASCII_LOWER))[0]
    return shingle_hashes(words, size)


@functools.lru_cache(maxsize=4096)
def _borders(groups: int) -> np.ndarray:
    """Groups are equal ranges of hash values, so a sorted set falls into them in order."""
    return np.array([(k << 64) // groups for k in range(1, groups)], np.uint64)


def _grouped(values: np.ndarray, groups: int) -> np.ndarray:
    """Where each group starts in the sorted values, and the end."""
    return np.concatenate([[0], np.searchsorted(values, _borders(groups)), [len(values)]])


def _set_id(values: np.ndarray) -> int:
    return int(mix(mix(values).sum(keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def _counted_range(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def shingle_ranks(documents: DataFrame, size: int) -> np.ndarray:
    """The place of each range of hash values when the least frequent comes first.

    All shingles of all texts count. Each task sends one table of fixed size, and the driver
    gets their sum.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for frame in frames:
            held = [_counted_range(shingles(text, size)) for text in frame["text"]]
            if held:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
        yield pd.DataFrame({"piece": range(COUNTED_PIECES),
                            "counts": [piece.tobytes() for piece in np.split(counts, COUNTED_PIECES)]})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for piece, counts in zip(frame["piece"], frame["counts"]):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"piece": list(sums), "counts": [total.tobytes() for total in sums.values()]})

    table = "piece INT, counts BINARY"
    pieces = (documents.select("text").mapInPandas(counted, table).repartition("piece")
              .mapInPandas(added, table).collect())
    counts = np.zeros((COUNTED_PIECES, (1 << COUNTED_BITS) // COUNTED_PIECES), np.int64)
    for row in pieces:
        counts[row["piece"]] = np.frombuffer(row["counts"], np.int64)
    ranks = np.empty(counts.size, np.int32)
    ranks[np.argsort(counts.ravel(), kind="stable")] = np.arange(counts.size)
    return ranks


def first_shingles(values: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The set's rarest shingles, so many that a similar set must hold one of them."""
    least_shared = -(-percent * len(values) // 100)
    order = np.argsort(ranks[_counted_range(values)], kind="stable")
    return values[order[:len(values) - least_shared + 1]]


def _parities(values: np.ndarray) -> np.ndarray:
    """Whether each group of shingles has an odd number of them, as bits."""
    groups = 64 * PARITY_WORDS
    held = np.bincount((values >> np.uint64(32)).astype(np.int64) % groups, minlength=groups)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _described(likeness: Likeness, ranks: Broadcast) -> Callable[..., Column]:
    """Id, size, count vector, parities and first shingles of each text's set; the id is null for an empty set."""
    @F.pandas_udf("set_id BIGINT, n_shingles BIGINT, point ARRAY<INT>, parities ARRAY<BIGINT>, first ARRAY<BIGINT>")
    def described(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, likeness.words) for text in texts]
        # A nullable integer column: as floats, ids beside a null would lose their last bits.
        return pd.DataFrame({
            "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], dtype="Int64"),
            "n_shingles": [len(s) for s in sets],
            "point": pd.Series([np.diff(_grouped(s, DIMENSIONS)).astype(np.int32) for s in sets], dtype=object),
            "parities": pd.Series([_parities(s) for s in sets], dtype=object),
            "first": pd.Series([first_shingles(s, ranks.value, likeness.percent).view(np.int64) if len(s)
                                else np.zeros(0, np.int64) for s in sets], dtype=object)})

    return described


def _set_ids(size: int) -> Callable[..., Column]:
    @F.pandas_udf("BIGINT")
    def set_ids(texts: pd.Series) -> pd.Series:
        sets = (shingles(text, size) for text in texts)
        return pd.Series(pd.array([_set_id(s) if len(s) else None for s in sets], dtype="Int64"))

    return set_ids


def _with_shingles(size: int) -> Callable[..., Column]:
    @F.pandas_udf(StructType([StructField("set_id", LongType()), StructField("shingles", ArrayType(LongType()))]))
    def with_shingles(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, size) for text in texts]
        return pd.DataFrame({"set_id": [_set_id(s) if len(s) else 0 for s in sets],
                             "shingles": pd.Series([s.view(np.int64) for s in sets], dtype=object)})

    return with_shingles


def _enough(percent: int, shared: Column, first_size: Column, second_size: Column) -> Column:
    """Whether so many shared shingles make sets of these sizes similar."""
    return 100 * shared >= percent * (first_size + second_size - shared)


def _summed_minima(first: Column, second: Column) -> Column:
    return sum((F.least(first[i], second[i]) for i in range(1, DIMENSIONS)), F.least(first[0], second[0]))


def _similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar, compared shingle by shingle."""
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
              .join(sets.select("set_id", "doc_id"), "set_id").checkpoint())
    small = wanted.count() <= SMALL_ID_COUNT
    wanted = wanted.select(F.col("set_id").alias("wanted_id"), F.col("doc_id").alias("holder"))
    texts = documents.select("doc_id", "text")
    held = (texts.join(F.broadcast(wanted) if small else wanted, F.col("doc_id").eqNullSafe(F.col("holder")))
            .select("wanted_id", _with_shingles(likeness.words)("text").alias("own"))
            .filter(F.col("own.set_id") == F.col("wanted_id"))
            .select(F.col("wanted_id").alias("set_id"), F.col("own.shingles").alias("shingles"))
            .dropDuplicates(["set_id"]).checkpoint())
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (pairs.join(held.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_shingles")), "a")
            .join(held.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_shingles")), "b")
            .filter(_enough(likeness.percent, shared, F.size("a_shingles"), F.size("b_shingles")))
            .select("a", "b"))


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that count vectors and parities allow to be similar.

    Where two sets' parities differ, at least one shingle of that group is not shared.
    """
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"{side}_size"),
                                       F.col("point").alias(f"{side}_point"),
                                       F.col("parities").alias(f"{side}_parities")), side)
    differing = sum((F.bit_count(F.col("a_parities")[i].bitwiseXOR(F.col("b_parities")[i]))
                     for i in range(PARITY_WORDS)), F.lit(0))
    sizes = F.col("a_size"), F.col("b_size")
    return (pairs.filter(_enough(percent, _summed_minima(F.col("a_point"), F.col("b_point")), *sizes))
            .filter(_enough(percent, (sizes[0] + sizes[1] - differing) / 2, *sizes))
            .drop(*[f"{side}_{c}" for side in ("a", "b") for c in ("size", "point", "parities")]))


def _leaders(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each set with one set that is the least of a cell of both, where the bounds allow a link."""
    pairs = (members.filter("set_id != least").select(F.col("least").alias("a"), F.col("set_id").alias("b"))
             .distinct())
    return _plausible(pairs, sets, percent).groupBy("b").agg(F.min("a").alias("a")).select("a", "b")


def _apart(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (a, b) that share a cell but no group yet, found by descending the tree of
    boxes, with the lower and the higher of their groups."""
    points = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("cell", "set_id", "before", F.coalesce("component", "set_id").alias("part")))
    mixed = (points.groupBy("cell").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .filter("low != high").select("cell"))
    # A box holds a cell's points of nearly one size and nearly one share of shingles before the cell's.
    points = (points.join(mixed, "cell").join(sets.select("set_id", "n_shingles", "point"), "set_id")
              .withColumn("box", F.floor(F.log("n_shingles") * 20) * 100
                          + F.floor(F.col("before") * 50 / F.col("n_shingles")))
              .withColumn("after", F.col("n_shingles") - F.col("before")).drop("before").checkpoint())
    corner = F.array(*[F.max(F.col("point")[i]) for i in range(DIMENSIONS)])
    boxes = points.groupBy("cell", "box").agg(
        corner.alias("point"), F.min("n_shingles").alias("n_shingles"), F.max("after").alias("after"),
        F.min("part").alias("low"), F.max("part").alias("high"))

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("cell", *[F.col(c).alias(f"{name}_{c}") for c in frame.columns if c != "cell"])

    # The shingles after the cell's, with its own, and the count vectors both bound what is shared.
    close = functools.reduce(Column.__and__, [
        _enough(percent, bound, F.col("a_n_shingles"), F.col("b_n_shingles"))
        for bound in (F.least("a_after", "b_after"), _summed_minima(F.col("a_point"), F.col("b_point")))])
    near = (side(boxes, "a").join(side(boxes, "b"), "cell")
            .filter("a_box <= b_box AND least(a_low, b_low) < greatest(a_high, b_high)").filter(close)
            .select("cell", "a_box", "b_box"))
    pairs = (near.join(side(points, "a"), ["cell", "a_box"]).join(side(points, "b"), ["cell", "b_box"])
             .filter("a_part != b_part AND (a_box < b_box OR a_set_id < b_set_id)").filter(close))
    ordered = [pick(f"a_{c}", f"b_{c}").alias(name)
               for c, names in (("set_id", ("a", "b")), ("part", ("low_part", "high_part")))
               for pick, name in zip((F.least, F.greatest), names)]
    return _plausible(pairs.select(*ordered).distinct(), sets, percent)


def similar_sets(spark: SparkSession, documents: DataFrame,
                 likeness: Likeness = GROUPED) -> tuple[DataFrame, DataFrame]:
    """The documents' ids, sizes and set ids, and each set's least linked document.

    The first table has the columns doc_id, set_id and n_shingles, one row per document; the
    second set_id and component_id.
    """
    prepare_session(spark)
    ranks = spark.sparkContext.broadcast(shingle_ranks(documents, likeness.words))
    rows = (documents.select("doc_id", _described(likeness, ranks)("text").alias("own"))
            .select("doc_id", "own.*").checkpoint())
    sets = (rows.filter("set_id IS NOT NULL").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"),
                 *[F.first(c).alias(c) for c in ("n_shingles", "point", "parities", "first")]).checkpoint())
    dealt = sets.select("set_id", F.posexplode("first").alias("before", "cell")).repartition("cell")
    # The dealt rows are written once and read twice: to find the cells of several sets, and
    # for their members.
    shared = (dealt.groupBy("cell").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
              .filter("least != most").select("cell", "least"))
    members = dealt.join(shared.hint("shuffle_hash"), "cell").checkpoint()

    links = _similar(_leaders(members, sets, likeness.percent).checkpoint(), sets, documents, likeness).checkpoint()
    groups = connected_components(links, "a", "b").checkpoint()
    rest = _apart(members, sets, groups, likeness.percent).checkpoint()
    if not rest.isEmpty():
        # One link joins two groups, so one pair of each two is compared before all that are left.
        tried = (rest.groupBy("low_part", "high_part").agg(F.min(F.struct("a", "b")).alias("pair"))
                 .select("pair.*").checkpoint())
        links = links.union(_similar(tried, sets, documents, likeness)).checkpoint()
        groups = connected_components(links, "a", "b").checkpoint()
        rest = rest.select("a", "b").join(tried, ["a", "b"], "left_anti")
        for side in ("a", "b"):
            rest = rest.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_part")),
                             side, "left")
        rest = rest.filter("a_part IS NULL OR b_part IS NULL OR a_part != b_part").select("a", "b").checkpoint()
        if not rest.isEmpty():
            links = links.union(_similar(rest, sets, documents, likeness))
            groups = connected_components(links, "a", "b")
    placed = (sets.select("set_id", "doc_id")
              .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("doc_id", "set_id", "n_shingles"),
            placed.join(least, "component").select("set_id", "component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of shingles and the least document linked to it."""
    rows, groups = similar_sets(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return (rows.join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, its least document stays.

    Of repeated rows, and of a group's rows with that least id, one stays.
    """
    rows, groups = similar_sets(spark, docs, DEDUPLICATED)
    counted = (rows.filter("set_id IS NOT NULL").groupBy("doc_id", "set_id").agg(F.count("*").alias("copies"))
               .join(groups, "set_id"))
    first = (counted.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component_id").agg(F.min("set_id").alias("kept_set")))
    judged = (counted.join(first.withColumnRenamed("component_id", "kept_id"),
                           F.col("component_id").eqNullSafe(F.col("kept_id")), "left")
              .withColumn("stays", F.col("doc_id").eqNullSafe(F.col("component_id"))
                          & (F.col("set_id") == F.col("kept_set"))).checkpoint())
    page = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("page"),
                       _set_ids(DEDUPLICATED.words)(docs["text"]).alias("own_set"))

    def those(condition: str, how: str, pages: DataFrame = page) -> DataFrame:
        listed = judged.filter(condition).select("doc_id", "set_id")
        if listed.count() <= SMALL_ID_COUNT:
            listed = F.broadcast(listed)
        return pages.join(listed, F.col("page.doc_id").eqNullSafe(listed["doc_id"])
                          & (F.col("own_set") == listed["set_id"]), how)

    kept = those("NOT stays OR copies > 1", "left_anti")
    if not judged.filter("stays AND copies > 1").isEmpty():
        kept = kept.union(those("stays AND copies > 1", "left_semi")
                          .dropDuplicates(["own_set"]))
    return kept.select("page.*")
