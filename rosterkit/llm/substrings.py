"""Removal of long word sequences that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document.  The minimiser of a window
is the smallest hash among its short word runs; neighbouring windows mostly share it, so
they travel together as one packed string (a super-k-mer) to the bucket of their minimiser.
Equal windows have equal minimisers and meet in one bucket, where sorting the windows
themselves counts them exactly.  Minimisers that occur once in the corpus cannot belong to
a repeated window; their strings are never sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import blocks, documents, save, utf8
from rosterkit.llm.words import hash_words, shingle_hashes

WINDOW = 35
# Words whose hash can be a minimiser.
RUN = 8
# Minimisers with more strings than this are not sorted in one bucket: their windows are
# counted one by one, added up before they are shuffled.
COMMON = 20_000
# Low bits of a hash that give way to its place, so that the first of equal runs wins.
_PLACE_BITS = np.uint64(28)

KEY = ["text_key", "row_key"]
_PIECES = "text_key long, row_key long, minimiser long, start int, windows int"
_PACKED = "text_key long, row_key long, minimiser long, start int, words binary"
_SPANS = "text_key long, row_key long, start int, stop int"
_DIGESTS = "text_key long, row_key long, start int, digest binary"
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def super_kmers(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: text, minimiser, first window and their number."""
    run = min(RUN, window)
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = shingle_hashes(words, run)
    order = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    # Minimum over each window by doubling the reach.
    reach, wanted = 1, window - run + 1
    low = order
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[: len(low) - step], low[step:])
        reach += step
    place = (low & np.uint64((1 << 28) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + window <= first[text + 1])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    starts = np.flatnonzero(new)
    at = inside[starts]
    return text[at], hashes[place[at]].view(np.int64), at - first[text[at]], np.diff(np.append(starts, len(inside)))


def _find_pieces(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in KEY]
            texts = utf8(batch.column("text"))
            for i, j in blocks(texts):
                words = hash_words(texts[i:j])
                text, minimiser, start, n = super_kmers(words.hashes, words.first, window)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(k[i:j][text]) for k in keys), pa.array(minimiser),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                    [*KEY, "minimiser", "start", "windows"],
                )

    return find


def _pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], list[bytes], list[dict]]]:
    """Key, words and wanted pieces of each text that has any."""
    for batch in batches:
        for a, b, text, pieces in zip(*(batch.column(c) for c in (*KEY, "text", "pieces"))):
            if pieces.is_valid:
                yield (a.as_py(), b.as_py()), text.as_py().encode().split(), pieces.as_py()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _pack(window: int):
    """Super-k-mers as packed strings: words joined by single spaces."""
    schema = pa.schema([("text_key", pa.int64()), ("row_key", pa.int64()), ("minimiser", pa.int64()),
                        ("start", pa.int32()), ("words", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*key, p["minimiser"], p["start"], b" ".join(words[p["start"] : p["start"] + p["windows"] + window - 1]))
            for key, words, pieces in _pieces_of(batches) for p in pieces
        )
        return _batches(rows, schema)

    return pack


def _digest(window: int):
    """Windows of common minimisers, each by a 128-bit digest of its words."""
    schema = pa.schema([("text_key", pa.int64()), ("row_key", pa.int64()), ("start", pa.int32()), ("digest", pa.binary())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*key, k, hashlib.blake2b(b" ".join(words[k : k + window]), digest_size=16).digest())
            for key, words, pieces in _pieces_of(batches) for p in pieces
            for k in range(p["start"], p["start"] + p["windows"])
        )
        return _batches(rows, schema)

    return digest


def repeated_windows(group: list[tuple[int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Word spans of one bucket's strings that lie in windows found at least twice.

    ``group`` has text key, row key, first word and packed words of each string.
    """
    windows = []
    for k, (_, _, _, packed) in enumerate(group):
        edges = [0, *accumulate(len(w) + 1 for w in packed.split(b" "))]
        windows += [(packed[a : b - 1], k, i) for i, (a, b) in enumerate(zip(edges, edges[window:]))]
    windows.sort()
    repeated = set()
    for one, other in zip(windows, windows[1:]):
        if one[0] == other[0]:
            repeated.add(one[1:])
            repeated.add(other[1:])
    span = None
    for k, i in sorted(repeated):
        if span and span[0] == k and i <= span[2]:
            span[2] = i + window
            continue
        if span:
            yield *group[span[0]][:2], group[span[0]][2] + span[1], group[span[0]][2] + span[2]
        span = [k, i, i + window]
    if span:
        yield *group[span[0]][:2], group[span[0]][2] + span[1], group[span[0]][2] + span[2]


def _count_buckets(window: int):
    """Streams buckets, which arrive sorted by minimiser, and keeps one of them at a time."""
    schema = pa.schema([("text_key", pa.int64()), ("row_key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, int]]:
        current, group = None, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("minimiser", *KEY, "start", "words"))
            for minimiser, *row in zip(*columns):
                if minimiser != current:
                    yield from repeated_windows(group, window)
                    current, group = minimiser, []
                group.append(tuple(row))
        yield from repeated_windows(group, window)

    return lambda batches: _batches(spans(batches), schema)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, digests, kept_texts = [], [], [], []
        for text, spans in zip(utf8(batch.column("text")), batch.column("spans").to_pylist()):
            words = text.split()
            keep = np.ones(len(words), bool)
            for span in spans or []:
                keep[span["start"] : span["stop"]] = False
            kept = b" ".join(words if not spans else [words[i] for i in np.flatnonzero(keep)])
            n_words.append(len(words))
            n_removed.append(int(len(words) - keep.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            kept_texts.append(kept.decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, window: int = WINDOW, common: int = COMMON) -> DataFrame:
    """Each row of ``docs`` without the words of repeated windows.

    A window is repeated when its words, exactly as written, also start anywhere else in the
    table, in the same text or in a repeated row.  All windows are judged on the input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``: the remaining words
    joined by single spaces.  Texts shorter than a window keep all words; null counts as
    empty.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows are told apart by what they hold.  Repeated rows share a key and a result.
    keyed = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"),
        F.xxhash64(text).alias("text_key"), F.xxhash64("doc_id", text).alias("row_key"),
    )
    pieces = save(keyed.select("text", *KEY).mapInArrow(_find_pieces(window), _PIECES), "pieces")
    uses = save(pieces.groupBy("minimiser").agg(F.count("*").alias("uses")).where("uses > 1"), "uses")

    def located(which: DataFrame) -> DataFrame:
        """Texts with their pieces that have one of these minimisers."""
        wanted = pieces.join(which.select("minimiser"), "minimiser").groupBy(*KEY).agg(
            F.collect_set(F.struct("minimiser", "start", "windows")).alias("pieces")
        )
        return keyed.join(wanted, KEY, "left").select("doc_id", "text", *KEY, "pieces")

    spans = (
        located(uses.where(F.col("uses") <= common)).mapInArrow(_pack(window), _PACKED)
        .repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(_count_buckets(window), _SPANS)
    )
    often = uses.where(F.col("uses") > common)
    if not often.isEmpty():
        # Used twice, yet not saved: both uses read the texts that the join above has shuffled.
        windows = located(often).mapInArrow(_digest(window), _DIGESTS)
        twice = windows.groupBy("digest").count().where("count > 1").select("digest")
        spans = spans.unionByName(
            windows.join(twice, "digest").select(*KEY, "start", (F.col("start") + window).alias("stop"))
        )
    removed = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return keyed.join(removed, KEY, "left").select("doc_id", "text", "spans").mapInArrow(_remove, _RESULT)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many were removed as repeats, and a digest of the rest."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
