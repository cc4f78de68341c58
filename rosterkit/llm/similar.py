"""Documents whose word shingles overlap, by a size-aware join of shingle sets.

Light sets have few shingles: each lists all its subsets of the sizes that a link requires,
so two linked sets share a subset for certain.  For heavy sets the number of subsets
explodes; they enter inverted lists instead, keyed by the smallest shingles under groups of
hash functions.  The boundary is the size at which listing subsets would cost more than
the lists.  Linked heavy sets share a list with a probability of 1 - 1e-7 or more.

A list of thousands of near copies is not expanded into pairs.  One member, its centre, is
compared with all others.  In a list of subsets that is the smallest set: it links to both sets
of every linked pair in the list.  In other lists it is the most connected one, and members
that did not come into its component are then compared with all members outside their own.
Sketches rule out most of these pairs.  Every other candidate pair is checked exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.components import components
from rosterkit.llm.tables import blocks, documents, save, utf8
from rosterkit.llm.words import hash_words, mix, shingle_hashes

# Two sets link when their common shingles are at least 80 of 100 in their union.
PERCENT = 80

# Inverted lists of a heavy set, and the hash functions that make up one key.  Sets that
# link share one key of four minima with probability 0.8 ** 4, and miss all 31 with 1e-7.
LISTS = 31
MINIMA = 4
_FACTORS = np.random.default_rng(11).integers(1, 2**63, LISTS * MINIMA, dtype=np.uint64) | np.uint64(1)

# A sketch has one bit for each group of shingle hashes: whether their number is odd.
SKETCH_WORDS = 16
# Members of a list that one task compares others with.
BLOCK_MEMBERS = 1000

_SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]
_SETS = (
    "doc_id long, text_key long, n_shingles long, set_id binary, keys array<long>, "
    f"sketch struct<{', '.join(f'{s}: long' for s in _SKETCH)}>"
)
_SHINGLES = "set_id binary, shingles binary"


def needed(a: int, b: int) -> int:
    """Common shingles that sets of ``a`` and ``b`` shingles need to link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


@cache
def subset_sizes(n: int, light: int) -> tuple[int, ...]:
    """Sizes of the subsets that a set of ``n`` lists, to meet all partners when one is light."""
    partners = range(max(1, -(-PERCENT * n // 100)), 100 * n // PERCENT + 1)
    return tuple(sorted({needed(n, m) for m in partners if min(n, m) <= light and needed(n, m) <= min(n, m)}))


@cache
def boundary() -> int:
    """Largest size of a light set: up to there, subsets are fewer than inverted lists."""
    n = 1
    while sum(comb(n + 1, c) for c in subset_sizes(n + 1, n + 1)) <= LISTS:
        n += 1
    return n


def subset_keys(shingles: np.ndarray) -> list[int]:
    """Keys of all subsets of the needed sizes, each from the sum of its hashes."""
    n, values = len(shingles), mix(shingles).tolist()
    total = sum(values)
    keys = []
    for size in subset_sizes(n, boundary()):
        keys += [total - sum(left) + size for left in combinations(values, n - size)]
    return [(k * 0x9E3779B97F4A7C15 & (2**64 - 1)) - 2**63 for k in keys]


def list_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Keys of each set's inverted lists: one row per set."""
    flat = np.concatenate(sets)
    flat ^= flat >> np.uint64(31)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(flat * f, starts) for f in _FACTORS], axis=1)
    keys = np.zeros((len(sets), LISTS), np.uint64)
    for k in range(MINIMA):
        keys = mix(keys * np.uint64(31) + minima[:, k::MINIMA] + np.arange(LISTS, dtype=np.uint64))
    return keys.view(np.int64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SKETCH_WORDS words per set; two rows differ in no more bits than the sets in shingles."""
    bits = 64 * SKETCH_WORDS
    out = np.zeros((len(sets), bits), np.uint8)
    for row, s in zip(out, sets):
        row[:] = np.bincount((mix(s) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(out, axis=1).view(np.int64)


def _shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    words = hash_words(texts, fold_case=True)
    return [np.unique(shingle_hashes(words.of(k))) for k in range(len(texts))]


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and keys of every document's shingle set."""
    light = boundary()
    for batch in batches:
        texts = utf8(batch.column("text"))
        for i, j in blocks(texts):
            sets = _shingle_sets(texts[i:j])
            heavy = [k for k, s in enumerate(sets) if len(s) > light]
            lists = dict(zip(heavy, list_keys([sets[k] for k in heavy]).tolist())) if heavy else {}
            keys = [lists.get(k, []) + (subset_keys(s) if len(s) <= 2 * light else []) for k, s in enumerate(sets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[i:j], batch.column("text_key")[i:j],
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())),
                 pa.StructArray.from_arrays([*map(pa.array, sketches(sets).T.copy())], _SKETCH)],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys", "sketch"],
            )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column("text"))
        for i, j in blocks(texts):
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id")[i:j], pa.array([s.tobytes() for s in _shingle_sets(texts[i:j])], pa.binary())],
                ["set_id", "shingles"],
            )


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose sets overlap enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shared_lists(sets: DataFrame) -> DataFrame:
    """Members of all lists with more than one, from distinct sets with their ``keys``.

    The member of a list with the largest ``rank`` is its centre.
    """
    keyed = sets.select("set_id", "n_shingles", F.posexplode("keys").alias("at", "key"), "keys").select(
        "set_id", "n_shingles", "key", F.get("keys", F.col("at") + 1).alias("next"),
        ((F.col("n_shingles") <= boundary()) | (F.col("at") >= LISTS)).alias("subset"),
    )
    postings = save(keyed, "postings")
    shared = postings.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    postings = save(postings.join(shared, "key"), "shared_postings")
    weight = postings.groupBy("set_id").agg(F.sum("members").alias("weight"))
    rank = F.when(F.col("subset"), -F.col("n_shingles")).otherwise(F.col("weight"))
    return save(postings.join(weight, "set_id").withColumn("rank", rank).drop("weight"), "ranked_postings")


def centre_pairs(lists: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of set ids: each list's centre with every other member."""

    def stars(postings: DataFrame, keys: list[str]) -> DataFrame:
        centre = postings.groupBy(*keys).agg(
            F.max(F.struct("rank", "set_id", F.col("n_shingles").alias("n"))).alias("centre")
        )
        pair = postings.join(centre, keys).where("set_id <> centre.set_id")
        low, high = F.least("n_shingles", "centre.n"), F.greatest("n_shingles", "centre.n")
        return pair.where(100 * low >= PERCENT * high).select(
            F.least("set_id", "centre.set_id").alias("a"), F.greatest("set_id", "centre.set_id").alias("b")
        )

    # Parts of a list that also share the next key get centres of their own.
    return stars(lists, ["key"]).union(stars(lists.where("NOT subset"), ["key", "next"])).distinct()


def remaining_pairs(lists: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct pairs that share a list but no component, as far as their sketches let them link.

    ``roots`` has the component (``root``) of each linked set (``node``).
    """
    members = lists.where("NOT subset").select("key", "set_id", "members", "rank").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("root", F.coalesce("root", "set_id"))
    home = members.groupBy("key").agg(
        F.max(F.struct("rank", "set_id", "root")).alias("centre"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    open_lists = home.where("low <> high").select("key", F.col("centre.root").alias("home"))
    members = save(
        members.join(open_lists, "key").join(sets.select("set_id", "n_shingles", "sketch"), "set_id").select(
            "key", "set_id", "root", "n_shingles", "sketch", (F.col("root") != F.col("home")).alias("apart"),
            F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("slots"),
        ), "open_lists",
    )
    one = members.where("apart").withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1))).alias("x")
    other = members.withColumn("slot", F.pmod(F.xxhash64("set_id"), F.col("slots")).cast("int")).alias("y")
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    differ = sum(F.bit_count(F.col(f"x.sketch.{s}").bitwiseXOR(F.col(f"y.sketch.{s}"))) for s in _SKETCH)
    # Of the shingles of both linked sets, at most 20 of 180 are in one set only.
    pair = one.join(other, ["key", "slot"]).where(
        (F.col("x.root") != F.col("y.root")) & (~F.col("y.apart") | (F.col("x.set_id") < F.col("y.set_id")))
        & ((100 + PERCENT) * differ <= (100 - PERCENT) * total)
    )
    return pair.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def check_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose shingle sets, made again from ``texts``, overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id").select(
        "set_id", F.xxhash64("row.doc_id", "row.text_key").alias("row_key")
    )
    shingles = save(
        texts.withColumn("row_key", F.xxhash64("doc_id", "text_key")).join(wanted, "row_key").select("set_id", "text")
        .mapInArrow(_shingles, _SHINGLES).dropDuplicates(["set_id"]), "shingles",
    )
    return (
        pairs.join(shingles.toDF("a", "shingles_a"), "a").join(shingles.toDF("b", "shingles_b"), "b")
        .mapInArrow(_check, "a binary, b binary")
    )


def link_documents(docs: DataFrame) -> DataFrame:
    """Each row's shingle set and the component of documents that it is linked to.

    Words have A-Z in lower case; sets hold the distinct five-word shingles of the whole text,
    or the whole sequence where there are fewer words.  Returns ``doc_id``, ``text_key`` (a hash
    of the text), ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by links) and
    ``first``, true for the row that stands for its component.  Null and empty texts have no
    shingles and form components of their own.  Repeated rows belong to one component and
    are all marked ``first`` if one is.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    described = save(texts.mapInArrow(_describe, _SETS), "sets")
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    # Documents with equal sets go on as one.
    sets = save(
        described.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(row).alias("row"), *(F.first(c).alias(c) for c in ("n_shingles", "keys", "sketch"))
        ), "distinct_sets",
    )
    lists = shared_lists(sets)
    pairs = save(centre_pairs(lists), "pairs")
    roots = save(components(check_pairs(pairs, sets, texts)), "roots")
    # Pairs with a centre that did not link need no second check.
    more = save(remaining_pairs(lists, sets, roots).join(pairs, ["a", "b"], "left_anti"), "more_pairs")
    if not more.isEmpty():
        roots = components(roots.toDF("a", "b").union(check_pairs(more, sets, texts)))
    members = sets.select("set_id", "row").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "row", F.coalesce("root", "set_id").alias("root")
    )
    heads = members.groupBy("root").agg(F.min("row").alias("head"))
    found = described.drop("keys", "sketch").join(members.join(heads, "root").select("set_id", "head"), "set_id", "left")
    alone = F.col("n_shingles") == 0
    return found.select(
        "doc_id", "text_key", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key")))).alias("first"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component; texts without words all stay."""
    first = link_documents(docs).where("first").select(
        F.xxhash64("doc_id", "text_key").alias("_row"), (F.col("n_shingles") == 0).alias("_alone")
    ).distinct()
    marked = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))).join(first, "_row")
    stay = marked.where("_alone").unionByName(marked.where("NOT _alone").dropDuplicates(["_row"]))
    return stay.drop("_row", "_alone")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and component of every document."""
    return link_documents(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")
