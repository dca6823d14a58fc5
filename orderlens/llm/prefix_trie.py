"""The tree of common beginnings of conversations.

Each distinct sequence of first turns is a node. Serving or training on many
conversations can share the work of a node among all that begin with it.

The tree is built by van Emde Boas recursion. Sequences are cut at half of the
greatest depth; the name of the prefix at the cut says which lower tree the rest
belongs to. Upper parts and rests are then both half as long, equal ones are
merged, and all of them are cut again in the same step, until single turns are
left. Sums over subtrees go the other way: in each step the totals of the trees
below a cut are grafted onto the turns above it. So a tree of depth d takes
log2(d) steps in each direction, whatever its shape.

Turns are put in order by ``turn`` (nulls first), equal ones by role and text.
Null roles and texts count as empty, and repeated rows are repeated turns. Columns
other than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored. An empty table
has no nodes. A task holds the digests of one conversation's turns, not its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from orderlens.session import materialize

ROOT = b""  # the name of the node without turns


@F.arrow_udf(ArrayType(BinaryType()))
def _prefix_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The name of every prefix: a digest of the previous prefix's name and the turn."""
    for batch in batches:
        named = []
        for turns in batch.to_pylist():
            names, name = [], ROOT
            for turn in turns:
                name = hashlib.blake2b(name + turn, digest_size=16).digest()
                names.append(name)
            named.append(names)
        yield pa.array(named, pa.list_(pa.binary()))


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``node`` (the name of all its turns) and ``path``,
    the names and text lengths of its prefixes. ``conversations`` may list ids without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(24)).alias("start"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    found = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
             .select("conv_id", F.col("t.chars").alias("chars"), _prefix_names(F.col("t.digest")).alias("names")))
    return found.select(
        "conv_id", F.coalesce(F.try_element_at("names", F.lit(-1)), F.lit(ROOT)).alias("node"),
        F.arrays_zip(F.col("names").alias("name"), F.col("chars").alias("chars")).alias("path"))


def _merged(pieces: DataFrame) -> DataFrame:
    """Equal pieces of sequences as one, with the number of conversations and the smallest id."""
    return (pieces.groupBy("top", "depth", F.element_at("path.name", -1).alias("last"))
            .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                 F.max("goes_on").alias("goes_on"), F.any_value("path").alias("path")).drop("last"))


def _grafted(cuts: DataFrame, totals: DataFrame) -> DataFrame:
    """What the trees below each cut add to every turn between the cut and the top of its tree."""
    above = F.concat(F.array(F.struct(F.col("top").alias("node"), F.lit(True).alias("is_top"))),
                     F.transform("path.name", lambda name: F.struct(name.alias("node"), F.lit(False).alias("is_top"))))
    return (cuts.select(F.element_at("path.name", -1).alias("cut"), above.alias("above"))
            .join(totals.withColumnRenamed("node", "cut"), "cut")
            .select(F.inline("above"), "n_leaves", "saved").groupBy("node", "is_top").agg(
                F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))


def _by_node(parts: list[DataFrame]) -> DataFrame:
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def prefix_trie(named: DataFrame) -> DataFrame:
    """The nodes of the tree over the conversations of ``sequences``.

    Columns: node and parent (names), depth, conv_id and parent_conv_id (the
    smallest conversations that begin with them), n_convs, n_children, n_leaves
    (childless nodes in the subtree, itself included) and saved_chars: what the
    subtree's turns would cost again in each further conversation.
    """
    copies = named.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                       F.any_value("path").alias("path"))
    whole = materialize(copies.select(F.lit(ROOT).alias("top"), F.lit(0).alias("depth"), "path", "n_convs", "conv_id",
                                      F.lit(False).alias("goes_on")), name="trie-sequences")
    root, height = whole.agg(F.struct(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")),
                             F.max(F.size("path"))).first()
    pieces, cuts, half = whole.filter(F.size("path") > 0), {}, 1 << max(0, (height or 0) - 1).bit_length()
    while half > 1:
        half //= 2
        goes_on = F.size("path") > half
        upper = F.struct("top", "depth", F.slice("path", 1, half).alias("path"), goes_on.alias("goes_on"))
        lower = F.struct(F.col("path")[half - 1]["name"].alias("top"), (F.col("depth") + half).alias("depth"),
                         F.slice("path", half + 1, half).alias("path"), F.lit(False).alias("goes_on"))
        parts = F.when(goes_on, F.array(upper, lower)).otherwise(F.array(upper))
        pieces = materialize(_merged(pieces.select("n_convs", "conv_id", F.inline(parts))), name="trie-pieces")
        cuts[half] = pieces.filter("goes_on")

    turns = pieces.select(F.col("path")[0]["name"].alias("node"), F.col("top").alias("parent"), (F.col("depth") + 1).alias("depth"),
                          "conv_id", "n_convs", F.col("path")[0]["chars"].alias("chars"))
    first = turns.sparkSession.createDataFrame(
        [(ROOT, None, 0, root["conv_id"], root["n_convs"], 0)] if root["n_convs"] else [], turns.schema)
    children = turns.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(turns.unionByName(first).join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), name="trie-nodes")

    own = nodes.select("node", "n_leaves", "saved")
    below = [nodes.filter("parent is not null").select(F.col("parent").alias("node"), "n_leaves", "saved")]
    grafts = []
    for half in sorted(cuts):
        grafts.append(materialize(_grafted(cuts[half], _by_node(below)), name="trie-grafts"))
        below.append(grafts[-1].filter("is_top").drop("is_top"))
    inner = [graft.filter("not is_top").drop("is_top") for graft in grafts]
    # Of the trees that hang from a node, all but the root's are grafted onto it as the end of an upper tree.
    totals = _by_node([own, *inner, *[part.filter(F.col("node") == F.lit(ROOT)) for part in below]])
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved").join(totals, "node").join(parents, "parent", "left")
            .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_chars")))


def joined_ids_sha256(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Per ``key``, the SHA-256 of its distinct numbers in ascending order, joined by commas.

    Numbers are first joined in runs of at most 1,024, and a task takes the runs
    of a key one after the other, so a key with a third of all rows stays small.
    """
    runs = (rows.groupBy(key, F.shiftright(number, 10).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_set(number)), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, current, digest = [], None, None
        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or at != current:
                    if digest is not None:
                        found.append((current, digest.hexdigest()))
                    current, digest = at, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip((key, "sha256"), row)) for row in found], schema)
            found = []
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{key: current, "sha256": digest.hexdigest()}], schema)

    schema = pa.schema([(key, pa.binary()), ("sha256", pa.string())])
    return (runs.repartition(key).sortWithinPartitions(key, "run").select(key, "ids")
            .mapInArrow(digests, f"{key} binary, sha256 string"))
