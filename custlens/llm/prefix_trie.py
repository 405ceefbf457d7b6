"""The trie of shared conversation openings, from sorted conversations.

Conversations are sorted by their turns, so those with a common opening stand side by
side. Between neighbours the number of common turns is known, and an opening of d
turns covers the stretch around a conversation where that number stays at d or above.
Every opening of every conversation looks for the ends of its stretch on its own, by
binary search over range minima. Blocks of the sorted order are worked through
independently; only openings that reach over the edge of a block are added up after.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from custlens.llm.rows import slices_by_size
from custlens.llm.sizes import broadcast_if_small

# Bytes of the digest that stands for a turn.
TURN_BYTES = 16
# Digests worked through at once.
BLOCK_BYTES = 4_000_000
# Ids of equal conversations are joined to text in blocks of this many ids.
IDS_PER_BLOCK = 65_536

NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = StructType([StructField("name", BinaryType()), StructField("parent_name", BinaryType()),
                    *[StructField(c, LongType()) for c in NUMBERS], StructField("ends", StringType())])


class RangeMinimum:
    """Minima of any stretch of an array, from those of stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from each first to each last place, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def extents(self, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch around each row in which all neighbours share at least so many turns.

        Value i tells what rows i - 1 and i share.
        """
        left, right = rows.copy(), rows.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, width = self.levels[k], 1 << k
            at = left - width + 1
            left -= width * ((at > 0) & (level[np.maximum(at, 0)] >= depths))
            at = right + 1
            inside = at < len(level)
            right += width * (inside & (level[np.where(inside, at, 0)] >= depths))
        return left, right


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two conversations have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN_BYTES
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differs.argmax()) // TURN_BYTES


def _opening_names(key: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... turns, up to a depth."""
    running, names = hashlib.blake2b(digest_size=TURN_BYTES), []
    for d in range(depth + 1):
        names.append(running.copy().digest())
        running.update(key[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return names


def block_nodes(keys: list[bytes], sizes: list[list[int]], members: np.ndarray, first_ids: np.ndarray,
                ends: list[str], before: bytes | None, after: bytes | None) -> dict[str, object]:
    """The openings of a block of different conversations, in columns of ``NODES``.

    ``before`` and ``after`` are the conversations next to the block. An opening that
    one of them has too gets a name, and counts only what lies in this block.
    """
    n = len(keys)
    length = np.array([len(k) // TURN_BYTES for k in keys])
    common = np.array([shared_turns(a, b) for a, b in zip([before, *keys], [*keys, after])])
    minima = RangeMinimum(np.concatenate([[-1], common[1:-1]]))
    row = np.repeat(np.arange(n), length + 1)
    starts = np.cumsum(length + 1) - length - 1
    depth = np.arange(len(row)) - starts[row]
    left, right = minima.extents(row, depth)

    # An opening belongs to the first conversation that has it.
    node = np.flatnonzero(left == row)
    l, r, d = row[node], right[node], depth[node]
    place = np.full(len(row), -1)
    place[node] = np.arange(len(node))
    up = np.maximum(node - 1, 0)
    parent = np.where(d > 0, place[starts[left[up]] + d - 1], -1)
    new = (l > 0) | (d > common[0])

    def upto(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    texts = upto(np.array([s for each in sizes for s in each], dtype=np.int64))
    offset = np.cumsum(length) - length

    def first_texts(rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return texts[offset[rows] + turns] - texts[offset[rows]]

    every = np.arange(n)
    whole = first_texts(every, length)
    counted, sums = upto(members), upto(members * whole)
    own = upto(whole - first_texts(every, np.maximum(common[:-1], 0)))
    leaves = upto(common[1:] < length)
    n_convs = counted[r + 1] - counted[l]
    above = np.maximum(d - 1, 0)
    # Each member would send all texts from here on; each text is needed once.
    sent = sums[r + 1] - sums[l] - n_convs * first_texts(l, above)
    needed = own[r + 1] - own[l + 1] + whole[l] - first_texts(l, np.maximum(above, common[l]))
    conv_id = RangeMinimum(first_ids).of(l, r)

    names = np.full(len(node) + 1, None, dtype=object)
    for reaches, key, shared in (((l == 0) & (d <= common[0]), keys[0], common[0]),
                                 ((r == n - 1) & (d <= common[-1]), keys[-1], common[-1])):
        openings = _opening_names(key, shared)
        for i in np.flatnonzero(reaches):
            names[i] = openings[d[i]]
    return {
        "name": names[:-1], "parent_name": names[parent], "conv_id": conv_id, "depth": d,
        "parent_conv_id": pa.array(conv_id[parent], mask=d == 0), "n_convs": n_convs,
        "n_children": np.bincount(parent[new & (d > 0)], minlength=len(node)),
        "n_leaves": leaves[r + 1] - leaves[l], "saved_tokens": sent - needed,
        "ends": [ends[i] if full else None for i, full in zip(l, d == length[l])]}


def _scan(edges: dict[int, tuple[bytes | None, bytes | None]]):
    """Work on one partition of the sorted conversations, given those next to it."""
    schema = to_arrow_schema(NODES)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        for batch in batches:
            for low, high in slices_by_size(batch.column(0), BLOCK_BYTES):
                yield batch.slice(low, high - low).to_pydict()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = blocks(batches)
        block = next(stream, None)
        if block is None:
            return
        before, last = edges[block["part"][0]]
        while block is not None:
            following = next(stream, None)
            after = last if following is None else following["key"][0]
            nodes = block_nodes(block["key"], block["sizes"], np.array(block["members"]),
                                np.array(block["first_id"]), block["ends"], before, after)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[f.name], type=f.type) for f in schema], schema=schema)
            before, block = block["key"][-1], following

    return work


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal sequences, with the digest of all its ids."""
    schema = None
    held, digest = None, None
    for batch in batches:
        schema = pa.schema([f for f in batch.schema if f.name not in ("sequence", "ids")]
                           + [pa.field("ends", pa.string())])
        done = []
        for row in batch.to_pylist():
            sequence, ids = row.pop("sequence"), row.pop("ids")
            if held is not None and sequence == held[0]:
                digest.update(b"," + ids.encode())
                held[1]["members"] += row["members"]
                held[1]["first_id"] = min(held[1]["first_id"], row["first_id"])
                continue
            if held is not None:
                done.append({**held[1], "ends": digest.hexdigest()})
            held, digest = (sequence, row), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([{**held[1], "ends": digest.hexdigest()}], schema=schema)


def different_conversations(df: DataFrame, id_column: str, turns_column: str) -> DataFrame:
    """Equal conversations as one row: (key, sizes, members, first_id, ends).

    ``key`` strings together a digest of each turn, ``sizes`` are the texts' lengths.
    """
    role, text = (lambda t, f=f: F.coalesce(t[f].cast("string"), F.lit("")) for f in ("role", "text"))
    turns = F.coalesce(F.col(turns_column), F.array())
    digests = F.transform(turns, lambda t: F.substring(F.sha2(F.concat(
        F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * TURN_BYTES))
    keyed = (df.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("id"),
                     F.unhex(F.array_join(digests, "")).alias("key"),
                     F.transform(turns, lambda t: F.length(text(t)).cast("long")).alias("sizes"))
             .withColumn("sequence", F.unhex(F.sha2("key", 256))))
    listed = keyed.groupBy("sequence", F.floor(F.col("id") / IDS_PER_BLOCK).alias("block")).agg(
        F.first("key").alias("key"), F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("members"),
        F.min("id").alias("first_id"), F.sort_array(F.collect_list("id")).alias("ids"))
    in_order = listed.repartition("sequence").sortWithinPartitions("sequence", "block").select(
        "sequence", "key", "sizes", "members", "first_id",
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return in_order.mapInArrow(
        _hash_ends, "key binary, sizes array<bigint>, members bigint, first_id bigint, ends string")


def _edges(bounds: list[Row]) -> dict[int, tuple[bytes | None, bytes | None]]:
    """The conversations before and after each partition."""
    return {row["part"]: (bytes(bounds[i - 1]["last"]) if i else None,
                          bytes(bounds[i + 1]["first"]) if i + 1 < len(bounds) else None)
            for i, row in enumerate(bounds)}


def shared_openings(df: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """Every different opening of the conversations, as nodes of a trie.

    ``turns_column`` holds an array of (role, text); null roles, texts and arrays count
    as empty. Rows without an id are left out, and a repeated row counts again. A node
    of depth d stands for d turns, the root for none. Columns: conv_id (smallest
    member), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or
    below it), saved_tokens (characters that its subtree's members need not repeat)
    and ends_sha256 (digest of the ids of conversations that end there). No
    conversations give no nodes.
    """
    ranged = (different_conversations(df, id_column, turns_column)
              .repartitionByRange("key").sortWithinPartitions("key")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # Two conversations for each partition.
    bounds = ranged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    nodes = ranged.mapInArrow(_scan(_edges(bounds.orderBy("part").collect())), NODES).checkpoint()
    added = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    over_edges = (nodes.where(F.col("name").isNotNull()).groupBy("name", "depth").agg(
        F.max("parent_name").alias("parent_name"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in added], F.max("ends").alias("ends")).checkpoint())
    parents = over_edges.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("__above"))
    everything = nodes.where(F.col("name").isNull()).unionByName(over_edges, allowMissingColumns=True)
    return everything.join(broadcast_if_small(parents), "parent_name", "left").select(
        "conv_id", "depth", F.coalesce("__above", "parent_conv_id").alias("parent_conv_id"), *added,
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
