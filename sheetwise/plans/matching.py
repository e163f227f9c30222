"""Client matching: near-duplicate names and clusters of linked delivery rows."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.keys import nk
from sheetwise.operators.components import connected_components
from sheetwise.sources.tables import Tables

MIN_NAME_LENGTH = 8
MAX_DISTANCE = 2
SEGMENTS = MAX_DISTANCE + 2  # so that two of them stay whole

# How far two whole segments can have moved, by the difference of the lengths: every step
# before the first, between them and behind the second costs an edit.
_STEPS = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
MOVES = [(longer, one, two) for longer, one, two in product(_STEPS, repeat=3)
         if abs(one) + abs(two - one) + abs(longer - two) <= MAX_DISTANCE]


def _segment(length: Column, i: Column) -> tuple[Column, Column]:
    """Start (1-based) and length of segment ``i`` when a name of ``length`` is cut in
    SEGMENTS near-equal parts, the shorter parts first."""
    base = F.floor(length / SEGMENTS).cast("int")
    short = F.lit(SEGMENTS) - length % SEGMENTS
    seg_len = F.when(i < short, base).otherwise(base + 1)
    start = F.lit(1) + i * base + F.greatest(i - short, F.lit(0))
    return start, seg_len


def similar_pairs(names: DataFrame, col: str = "name") -> DataFrame:
    """Unordered pairs of distinct names at most MAX_DISTANCE edits apart, with distance.

    Candidates come from the pigeonhole rule (partition-based similarity join): of the
    SEGMENTS parts of a name, a name within MAX_DISTANCE edits of it holds two unchanged,
    moved by a few positions at most. Each name is indexed by every two of its parts and
    probed with the substrings at the places where they can be, a fixed number of keys per
    name. A common ending or first name alone thus makes no candidates. These are then
    checked with the exact edit distance over code points.
    """
    base = names.select(F.col(col).alias("name")).withColumn("len", F.length("name"))
    two = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                              for i, j in combinations(range(SEGMENTS), 2)])).alias("two")
    moves = F.explode(F.array(*[
        F.struct(F.lit(longer).alias("longer"), F.lit(i).alias("i"), F.lit(j).alias("j"))
        for longer, i, j in MOVES])).alias("move")

    def piece(own: Column, which: str, move: Column) -> Column:
        """The part of a name where segment ``which`` of one of length ``len`` would be;
        null beyond its ends."""
        start, size = _segment(F.col("len"), F.col(f"two.{which}"))
        at = start + move
        return F.when((at >= 1) & (at + size - 1 <= F.length(own)), F.substring(own, at, size))

    key = ["len", "two", "one", "other"]
    index = base.select("name", "len", two).select(
        F.col("name").alias("name_a"), "len", "two", piece(F.col("name"), "i", F.lit(0)).alias("one"),
        piece(F.col("name"), "j", F.lit(0)).alias("other"))
    probes = (base.select("name", "len", moves)
              .select("name", (F.col("len") - F.col("move.longer")).alias("len"), "move", two)
              .select(F.col("name").alias("name_b"), "len", "two",
                      piece(F.col("name"), "i", F.col("move.i")).alias("one"),
                      piece(F.col("name"), "j", F.col("move.j")).alias("other"))
              .dropna(subset=["one", "other"]))
    pairs = (index.join(probes, key)
             .filter(F.col("name_a") < F.col("name_b"))
             .select("name_a", "name_b").distinct())
    dist = F.levenshtein("name_a", "name_b", MAX_DISTANCE)
    return (pairs.withColumn("distance", dist)
            .filter((F.col("distance") >= 1) & (F.col("distance") <= MAX_DISTANCE))
            .select("name_a", "name_b", F.col("distance").cast("int")))


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of client names at most two edits apart, likely typing variants.

    Names are the distinct normalised client names of the staged rows and the stored
    delivery dimension, at least MIN_NAME_LENGTH code points long. Only pairs sharing
    two segments are compared (see :func:`similar_pairs`); a pair is reported once, the
    smaller name first.
    """
    t = Tables(spark, data_dir)
    names = (t.rows.select(nk("ClientName").alias("name"))
             .unionByName(t.prior_delivery.select(nk("ClientName").alias("name")))
             .filter(F.col("name").isNotNull() & (F.length("name") >= MIN_NAME_LENGTH))
             .distinct())
    return similar_pairs(names)


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows grouped into clusters linked by shared names or shared places.

    Every row is linked to the smallest row that shares its name, and to the smallest one
    that shares its place, so no pairs within a name or a place are built.
    """
    d = Tables(spark, data_dir).prior_delivery.select(
        "DeliveryId", nk("ClientName").alias("kn"), nk("DeliveryAddress").alias("ka"),
        nk("DeliveryPostcode").alias("kp"))
    links = None
    for keys in (["kn"], ["ka", "kp"]):
        rows = d.dropna(subset=keys)
        hub = rows.groupBy(*keys).agg(F.min("DeliveryId").alias("a"))
        own = rows.join(hub, keys).select("a", F.col("DeliveryId").alias("b"))
        links = own if links is None else links.unionByName(own)
    found = connected_components(links).withColumnRenamed("id", "DeliveryId")
    labels = d.select("DeliveryId").distinct().join(found, "DeliveryId", "left").select(
        "DeliveryId", F.coalesce("component", "DeliveryId").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "DeliveryId", F.col("label").cast("bigint").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))
