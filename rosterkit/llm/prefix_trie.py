"""A prefix trie of conversations: which openings are shared, and what sharing them would save.

A node is a distinct sequence of first turns.  Totals over subtrees come from time-forward
processing: nodes are sorted externally by reverse level order, and every node hands its
totals to its parent through a priority queue that spills to files.  The parent meets them
when its own turn in that order comes.

The trie is cut into shards that are processed apart.  Nodes shared by very many
conversations form its top; each subtree below the top is a shard, however hot its opening.
Since every turn belongs to one node per level, fewer than TOP_NODES nodes can be that
heavy, so the top is small at any input size.  It is processed last, from what the
shards' roots pass up.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.tables import save

# Nodes that the top of the trie may have: bounds what is broadcast (some 50 bytes each).
TOP_NODES = 100_000
# Conversations that a shard may hold at least, before subtrees are split further.
SHARD_CONVERSATIONS = 1000
# Messages that a queue holds in memory before it writes them to a file.
QUEUE_MESSAGES = 500_000
OUTPUT_ROWS = 10_000

ROOT = b""
# Bits of conversation keys that share a piece of a node's list of members.
_PIECE_BITS = 12

_PREFIX_FIELDS = ["conv_id", "depth", "node", "parent", "chars", "last"]
_PREFIXES = "conv_id long, depth long, node binary, parent binary, chars long, last boolean"
_FIELDS = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODES = (
    "conv_id long, depth long, parent binary, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, parent_conv_id long"
)


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    What exceeds it is written, sorted, to a temporary file of the task.  Such a file is
    part of one attempt, like the spill files of a sort: a new attempt starts anew.
    """

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int]] = []  # the first message left in each file
        self.files: list = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for kept in sorted(self.heap):
                pickle.dump(kept, file)
            file.seek(0)
            self.heap = []
            self.files.append(file)
            self._advance(len(self.files) - 1)

    def _advance(self, run: int) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(self.files[run]), run))
        except EOFError:
            self.files[run].close()

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Takes out the messages that start with ``key``, which must be the smallest left."""
        while self.heap and self.heap[0][: len(key)] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][: len(key)] == key:
            message, run = heapq.heappop(self.runs)
            self._advance(run)
            yield message


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and number of first turns, with their digest; turns come in order."""
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    conv = held = None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _PREFIX_FIELDS)

    for batch in batches:
        rows = []
        for conv_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
            if conv_id != conv:
                if held:
                    rows.append((*held, True))
                conv, held = conv_id, (conv_id, 0, ROOT, None, 0)
            if digest is not None:  # else the row only names the conversation
                rows.append((*held, False))
                _, depth, parent, *_ = held
                held = (conv_id, depth + 1, hashlib.blake2b(parent + digest, digest_size=16).digest(), parent, chars)
        if rows:
            yield batch_of(rows)
    if held:
        yield batch_of([(*held, True)])


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of members, which come in ascending order."""
    node, state, done = None, None, []
    for batch in batches:
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if key == node:
                state.update(b",")
            else:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
            done = []
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def members_digest(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per ``node``: the hash of its ``conv_id``s, ascending and joined by commas.

    Neighbouring keys are joined into pieces first, so that the task that hashes a node
    with very many members streams few rows.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", _PIECE_BITS).alias("at")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece")
    )
    return (
        pieces.repartition("node").sortWithinPartitions("node", "at").select("node", "piece")
        .mapInArrow(_hash_members, "node binary, ends_sha256 string")
    )


def pass_forward(nodes: DataFrame, top: bool = False) -> DataFrame:
    """Subtree totals of ``nodes``, whose rows come by reverse level order within each shard.

    A node's row is complete when its parent comes: only then is ``parent_conv_id`` known.
    Nodes whose parent lies outside the shard keep ``parent`` for the next step.
    """

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, out = SpillingQueue(), []
        schema = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.string(), pa.int64()]

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), schema)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, [*_FIELDS, "parent_conv_id"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("node", "is_root", *_FIELDS))
            for node, is_root, conv_id, depth, parent, convs, children, leaves, saved, ends in zip(*columns):
                for _, _, child in queue.pop_equal((-depth, node)):
                    children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
                    out.append((*child, conv_id))
                row = (conv_id, depth, parent, convs, children, leaves or 1, saved, ends)
                if is_root:
                    out.append((*row, None))
                else:
                    queue.push((1 - depth, parent, row))
                if len(out) >= OUTPUT_ROWS:
                    yield flush()
        if out:
            yield flush()

    placed = nodes.repartition(1) if top else nodes.repartition("shard")
    order = placed.sortWithinPartitions(F.desc("depth"), "node")
    return order.select("node", "is_root", *_FIELDS).mapInArrow(forward, _NODES)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``, null first,
    and where it is equal by a hash of role and text; repeated rows count as turns of their
    own.  Null roles and texts are empty.  ``conversations`` may list further ``conv_id``s that have no
    turns.  Rows without ``conv_id`` belong to no conversation.  Other columns are not read.

    Returns ``conv_id`` (the smallest member: a conversation that starts with the node's turns),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (over the subtree, the code points of each node's last text for every
    member but one) and ``ends_sha256`` (of the members with no further turn).  The root has
    ``depth`` 0.  Without conversations there is no node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )
    if conversations is not None:
        alone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        turns = turns.unionByName(alone, allowMissingColumns=True)
    turns = save(turns, "turns")
    prefixes = save(
        # The row that only names a conversation has no digest and comes first.
        turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
        .select("conv_id", "digest", "chars").mapInArrow(_prefixes, _PREFIXES), "prefixes",
    )
    ends = members_digest(prefixes.where("last").select("conv_id", "node"))
    nodes = save(
        prefixes.groupBy("node", "parent", "depth", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")),
        "nodes",
    )

    # The top: the root, and nodes that more than `limit` conversations share.
    limit = max(shard, (nodes.agg(F.sum("n_convs")).first()[0] or 0) // TOP_NODES)
    is_top = (F.col("n_convs") > limit) | (F.col("depth") == 0)
    # How deep the top reaches along each conversation; the node below it names the shard.
    deepest = (
        prefixes.select("conv_id", "node").join(F.broadcast(nodes.where(is_top).select("node", "depth")), "node")
        .groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    )
    reach = prefixes.select("conv_id", "node", "depth").join(deepest, "conv_id").where("depth = deepest + 1").select(
        "conv_id", F.col("node").alias("shard"), F.col("depth").alias("shard_depth")
    )
    # A light node lies in the shard of its smallest member.
    zero = F.lit(0).cast("long")
    own = nodes.join(ends, "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
    light = own.where(~is_top).join(reach, "conv_id").withColumn("is_root", F.col("depth") == F.col("shard_depth"))
    done = save(pass_forward(light), "shards")

    # Shard roots hand their totals to the top, which knows their parents.
    upper = save(own.where(is_top), "top")
    roots = done.where("parent_conv_id IS NULL")
    passed = roots.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    summed = upper.join(passed, "node", "left").withColumns({
        "n_children": F.coalesce("children", zero), "n_leaves": F.coalesce("leaves", zero),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", zero), "is_root": F.col("parent").isNull(),
    })
    named = roots.drop("parent_conv_id").join(
        F.broadcast(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))), "parent"
    )
    return (
        done.where("parent_conv_id IS NOT NULL").unionByName(named).unionByName(pass_forward(summed, top=True))
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )
