"""Near-duplicate groups by b-bit MinHash, with every link confirmed on the full shingle sets.

1. Each document becomes the minima of its shingle hashes under many hash functions.
   Documents with the same shingle set are one class from here on.
2. Bands of minima give buckets of likely pairs. In each bucket all members are
   compared with its first one: as many pairs as members, however large the group.
3. Confirmed links are contracted to components. Only buckets that still hold more
   than one component are compared member by member, on the low bits of the minima:
   counting equal bits, corrected for chance, estimates the similarity of millions of
   pairs a second. Likely pairs are confirmed on the spot.

So no group is expanded into its pairs, and no link between different texts is lost
but for the chance that a similar pair shares no band (3 in a million at 0.8).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcarbon.llm.text import coded_words, hash_words, mix, slices, texts_of
from gridcarbon.session import new_run_dir

BANDS, ROWS = 32, 5
LOW_BITS = 4
BLOCK = 2_048
# Estimates below the threshold by more than this many standard errors are taken as unlike.
ERRORS = 6.0

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than ``size`` are one shingle, none are none."""
    codes, firsts, words = coded_words(texts)
    hashes = hash_words(words)[codes]
    for a, b in zip(firsts[:-1], firsts[1:]):
        width = min(size, b - a)
        found = hashes[a:b - width + 1] if width else hashes[:0]
        for k in range(1, width):
            found = mix(found, hashes[a + k:b - width + 1 + k])
        yield np.unique(found)


def alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether at least ``percent`` of all shingles of two sets are in both."""
    if not (len(one) and len(other)):
        return False
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    shared = int((one[at] == other).sum())
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Least value of the shingles under each hash function."""
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 256):
        values = low[i:i + 256, None] * _FACTORS + _TERMS
        values ^= values >> np.uint32(15)
        np.minimum(least, (values * np.uint32(0x2C1B3C6D)).min(0), out=least)
    return least


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, same (equal for equal shingle sets), bands, bits (low bits of the minima)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in slices(batches):
            counts, same, bands, bits = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                least = minima(shingles)
                key = band.copy()
                for row in least.reshape(BANDS, ROWS).T:
                    key = mix(key, row.astype(np.uint64))
                counts.append(len(shingles))
                with np.errstate(over="ignore"):
                    same.append(shingles.sum().tobytes() + mix(shingles, shingles).sum().tobytes())
                bands.append(key.view(np.int64))
                bits.append(np.packbits((least[:, None] >> np.arange(LOW_BITS, dtype=np.uint32)).astype(np.uint8) & 1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "same", "bands", "bits"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, same binary, bands array<long>, bits binary")


def _confirmed(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough.

    Pairs with the same a are dealt to several tasks by b. The text of a comes first
    in each share, those of its partners follow, so a task holds one set at a time.
    """
    dealt = pairs.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(64)))
    heads = dealt.select("a", "share").distinct().join(texts.withColumnRenamed("doc_id", "a"), "a").select(
        "a", "share", F.lit(None).cast("long").alias("b"), "text")
    others = dealt.join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "share", "b", "text")
    ordered = heads.unionByName(others).repartition("a", "share").sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.empty(0, np.uint64)
        for batch in slices(batches):
            found = []
            for a, b, other in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                                   shingle_sets(batch.column("text"), size)):
                if b is None:
                    head = other
                    continue
                if alike(head, other, percent):
                    found.append((a, b))
            yield _pairs(found)

    return ordered.mapInArrow(confirm, "a long, b long")


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """id and component (its least id) of every id in ``links`` (a, b).

    Each round ties the larger neighbours of every id to its least neighbour, then
    the smaller ones. Paths shrink by half or more a round, and no id's links gather
    in one task. Every round is written to ``folder``.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    for turn in range(100):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            below.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        small.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("links have not settled into groups; more rounds are needed")
    return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _links_between(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between members of one bucket that are in different components.

    ``members`` has band, id, component, n_shingles, bands, bits, text and n (members
    of the bucket). A large bucket is cut into blocks, and each pair of blocks is a
    task's work of its own. A pair is compared in the first bucket that both share,
    and only likely pairs are compared on their sets, so no pairs travel.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    names = ["band", "i", "j", "id", "component", "n_shingles", "bands", "bits", "text"]
    dealt = (members.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).select(*names)
             .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "id"))
    k, least = BANDS * ROWS, percent / 100 + (1 - percent / 100) * 0.5 ** LOW_BITS
    enough = k * least - ERRORS * (k * least * (1 - least)) ** 0.5

    def compare(group: list[tuple]) -> Iterator[tuple[int, int]]:
        ids, parts, sizes = (np.array([x[i] for x in group], np.int64) for i in (3, 4, 5))
        if len(set(parts.tolist())) < 2:
            return
        bands = np.array([x[6] for x in group], np.int64)
        bits = np.unpackbits(np.frombuffer(b"".join(x[7] for x in group), np.uint8)).reshape(len(group), k, LOW_BITS)
        minis = np.packbits(bits, axis=2)[:, :, 0]
        sets: dict[int, np.ndarray] = {}

        def shingles(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = next(shingle_sets(pa.array([group[i][8]]), size))
            return sets[i]

        for x in range(len(group) - 1):
            # Sets of too different sizes can't be alike.
            rest = np.flatnonzero((parts[x + 1:] != parts[x]) & (
                100 * np.minimum(sizes[x + 1:], sizes[x]) >= percent * np.maximum(sizes[x + 1:], sizes[x]))) + x + 1
            rest = rest[(minis[rest] == minis[x]).sum(1) >= enough]
            rest = rest[bands[rest, (bands[rest] == bands[x]).argmax(1)] == group[x][0]]
            for y in rest:
                if parts[y] != parts[x] and alike(shingles(x), shingles(y), percent):
                    parts[parts == parts[y]] = parts[x]
                    yield int(ids[x]), int(ids[y])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, key = [], None
        for batch in slices(batches):
            found = []
            for row in zip(*(batch.column(x).to_pylist() for x in names)):
                if row[:3] != key:
                    found += compare(group) if len(group) > 1 else []
                    group, key = [], row[:3]
                group.append(row)
            yield _pairs(found)
        yield _pairs(list(compare(group)) if len(group) > 1 else [])

    return dealt.mapInArrow(search, "a long, b long")


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], pa.int64()) for i in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts: doc_id, n_shingles, component_id.

    Two documents are linked if at least ``percent`` of all their distinct shingles
    are in both. component_id is the least doc_id that links lead to, the document's
    own included. Empty and null texts are linked with nothing. Repeated rows with
    one doc_id give one row, that of the largest shingle set.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    texts = texts_of(docs)

    def kept(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = kept("signatures", _signatures(texts, shingle_words))
    sizes = signed.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "same")).alias("x")).select("doc_id", "x.*")
    classes = sizes.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("id"))
    firsts = signed.join(classes.select(F.col("id").alias("doc_id"), "same"), ["doc_id", "same"])
    banded = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = kept("members", banded.join(buckets, "band"))

    several = kept("texts", texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id"))
    starred = members.where("id <> a").select("a", F.col("id").alias("b")).distinct()
    links = kept("links", _confirmed(several, starred, shingle_words, percent))
    joined = components(spark, links, f"{folder}/groups")
    labelled = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_ = (labelled.join(mixed.select("band"), "band")
             .join(firsts.select(F.col("doc_id").alias("id"), "n_shingles", "bands", "bits"), "id")
             .join(several.withColumnRenamed("doc_id", "id"), "id"))
    more = kept("more", _links_between(open_, shingle_words, percent))
    joined = components(spark, links.unionByName(more), f"{folder}/all-groups")

    return (sizes.join(classes, "same", "left").join(joined, "id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "id")).alias("component_id")))


def without_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the least doc_id."""
    found = near_duplicates(docs, shingle_words, percent)
    copies = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
