"""The tree of turns that conversations share, with what sharing them saves.

Conversations that start alike are one path until they part. Every distinct
sequence of first turns is a node, under the one with a turn less; the root
has none. The tree is built by truncation, from the deepest nodes up: at each
depth the conversations that end there join the nodes that came up from below,
rows of one node are merged, and the last turn is taken off, which makes them
rows of the parent. Totals of a subtree come along, so that one way up finds
all nodes and all their figures.

Below a node where nothing parts or ends, turns come off in one go: the steps
are as many as there are depths at which paths meet, not as many as the
longest conversation has turns. Each step is an aggregate over all nodes, so a
first turn that a third of the conversations share never fills one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, small_side, stored

# Conversation ids are joined into pieces of about this many characters before they are hashed.
PIECE = 1 << 20


def ordered_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(conversation, turns)``: each one's turns as an array of role and text.

    Rows are ordered by ``turn``, null first, then role and text; a null role or
    text is empty. Rows without a conversation are left out. A conversation
    has to fit into one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.where(F.col(conversation).isNotNull()).groupBy(conversation)
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select(conversation, F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns")))


def _paths(turns: str) -> Column:
    """A key for each number of first turns, from none, and the characters of that many texts."""
    def run(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations:
            key, chars = b"", 0
            nodes = [{"key": key, "chars": chars}]
            for role, text in zip(*[f.to_pylist() for f in turns.values.flatten()]) if turns.values else ():
                role, chars = role.encode(), chars + len(text)
                key = hashlib.blake2b(b"%s%d:%s%s" % (key, len(role), role, text.encode()), digest_size=16).digest()
                nodes.append({"key": key, "chars": chars})
            out.append(nodes)
        return pa.array(out, pa.list_(pa.struct([("key", pa.binary()), ("chars", pa.int64())])))

    return F.arrow_udf(run, "array<struct<key:binary,chars:long>>").asNondeterministic()(turns)


def joined_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``(group, sha256)`` of each group's numbers, ascending and joined by commas.

    All tasks sort and join stretches of the numbers; the one that hashes a
    group then reads these pieces in order and holds one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, parts, size = None, None, [], 0
        schema = pa.schema([("group", pa.binary()), ("first", pa.int64()), ("piece", pa.string())])

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"group": now, "first": first, "piece": ",".join(parts)}], schema)

        for batch in batches:
            done = []
            for name, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if parts and (name != now or size > PIECE):
                    done.append(piece())
                    parts, size = [], 0
                if not parts:
                    now, first = name, n
                parts.append(str(n))
                size += len(parts[-1]) + 1
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if parts:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            groups, sums = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == now and sha:
                    sha.update(b"," + text.encode())
                    continue
                if sha:
                    groups.append(now)
                    sums.append(sha.hexdigest())
                now, sha = name, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.binary()), pa.array(sums, pa.string())], ["group", "sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([sha.hexdigest()])], ["group", "sha256"])

    rows = rows.select(F.col(group).alias("group"), F.col(number).alias("number"))
    pieces = (rows.repartitionByRange("group", "number").sortWithinPartitions("group", "number")
              .mapInArrow(join, "group binary, first long, piece string"))
    return (pieces.repartition("group").sortWithinPartitions("group", "first").select("group", "piece")
            .mapInArrow(digest, "group binary, sha256 string"))


def prefix_tree(conversations: DataFrame, conversation: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the tree of ``conversations``, which hold an id and an array of turns.

    ``conv_id`` is the smallest id that starts with the node's turns and
    ``parent_conv_id`` that of its parent (root: null), ``depth`` its number of
    turns, ``n_convs`` how many conversations start with them, ``n_children``
    and ``n_leaves`` its children and the childless nodes of its subtree
    (itself, if it has no children). ``saved_tokens`` sums over the subtree the
    characters of each node's last text times the conversations that need not
    store it again. ``ends_sha256`` is a checksum of the ids of the conversations
    that end there. Conversations without turns end at the root; ids must not
    repeat. No conversations give no nodes.
    """
    bounded_batches(conversations.sparkSession)
    paths = stored(conversations.select(F.col(conversation).alias("conv"), _paths(turns).alias("path"))
                   .withColumn("end", F.element_at("path", -1).key), "paths")
    copies = paths.groupBy("end").agg(F.min("conv").alias("conv"), F.count("*").alias("n"))
    ended = stored(paths.join(copies, ["end", "conv"]), "ended")  # one row per different conversation

    # nodes where paths part or end; everywhere else turns come off without a look at other rows
    steps = F.transform(F.slice("path", 2, F.size("path")), lambda p, i: F.struct(
        F.element_at("path", i + 1).key.alias("key"), p.key.alias("child")))
    forks = (ended.select(F.explode(steps).alias("s")).groupBy("s.key")
             .agg(F.min("s.child").alias("a"), F.max("s.child").alias("b")).where("a != b").select("key"))
    stops = stored(forks.unionByName(ended.select(F.col("end").alias("key"))).distinct(), "stops")
    inner = (ended.select("end", F.posexplode("path").alias("depth", "p")).where("depth > 0 AND p.key != end")
             .select("end", "depth", F.col("p.key").alias("key")).join(small_side(stops), "key", "left_semi")
             .groupBy("end").agg(F.collect_list("depth").alias("inner")))
    waiting = (ended.join(inner, "end", "left")
               .withColumn("stops", F.sort_array(F.concat(F.array(F.lit(0)), F.coalesce("inner", F.array().cast("array<int>")))))
               .select("conv", "n", "path", "stops", (F.size("path") - 1).alias("depth"), F.lit(0).alias("children"),
                       F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), F.lit(True).alias("ends")))
    waiting = [stored(waiting, "waiting")]
    depths = [r.depth for r in waiting[0].select(F.explode(F.concat("stops", F.array("depth"))).alias("depth"))
              .distinct().orderBy(F.desc("depth")).collect()]

    for depth in depths:
        here = waiting[0].where(F.col("depth") == depth)
        for table in waiting[1:]:
            here = here.unionByName(table.where(F.col("depth") == depth).select(*here.columns))
        one = F.min(F.struct("conv", "path", "stops")).alias("one")
        merged = (here.groupBy(F.element_at("path", depth + 1).key.alias("key"))
                  .agg(one, F.sum("n").alias("n"), F.sum("children").alias("n_children"), F.sum("leaves").alias("leaves"),
                       F.sum("saved").alias("saved"), F.max("ends").alias("ended")))
        up = F.element_at(F.filter("one.stops", lambda s: s < depth), -1) if depth else F.lit(None).cast("int")
        chars = F.element_at("one.path", depth + 1).chars
        own = chars - F.element_at("one.path", depth).chars if depth else F.lit(0)
        merged = merged.select(
            "key", "n", "n_children", "ended", F.lit(depth).alias("node_depth"), up.alias("depth"),
            F.greatest("leaves", F.lit(1)).alias("leaves"), (F.col("saved") + (F.col("n") - 1) * own).alias("node_saved"),
            F.col("one.conv").alias("conv"), F.slice("one.path", 1, depth + 1).alias("path"), F.col("one.stops").alias("stops"))
        # what the parent's row adds up: this subtree with the turns down from there
        above = F.element_at("path", F.greatest(F.lit(1), F.lit(depth))).chars - F.element_at("path", F.col("depth") + 1).chars
        merged = merged.withColumns({"saved": F.col("node_saved") + (F.col("n") - 1) * above,
                                     "children": F.lit(1), "ends": F.lit(False)})
        waiting.append(stored(merged, "nodes"))

    if not depths:
        return waiting[0].selectExpr("conv AS conv_id", "n AS depth", "n AS parent_conv_id", "n AS n_convs", "n AS n_children",
                                     "n AS n_leaves", "n AS saved_tokens", "string(n) AS ends_sha256")
    nodes = waiting[1]
    for table in waiting[2:]:
        nodes = nodes.unionByName(table)
    digests = joined_digests(paths, "end", "conv").select(F.col("group").alias("key"), "sha256")
    nodes = nodes.join(digests, "key", "left")
    root = waiting[-1].first().conv
    # the node and those above it up to the next stop, which the same conversations share
    run = nodes.withColumn("at", F.explode(F.sequence(F.coalesce(F.col("depth") + 1, F.lit(0)), F.col("node_depth"))))
    last, top = F.col("at") == F.col("node_depth"), F.col("at") == F.col("depth") + 1
    above = F.element_at("path", F.greatest(F.lit(1), F.col("node_depth"))).chars - F.element_at("path", F.greatest(F.lit(1), F.col("at"))).chars
    run = run.select(
        F.col("conv").alias("conv_id"), F.col("at").cast("long").alias("depth"),
        F.when(top & (F.col("depth") > 0), F.element_at("path", F.col("at")).key).alias("parent"),
        F.when(F.col("at") > 0, F.when(top, F.lit(root)).otherwise(F.col("conv"))).alias("own_parent"),
        F.col("n").alias("n_convs"), F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("node_saved") + (F.col("n") - 1) * above).alias("saved_tokens"),
        F.when(last & F.col("ended"), F.col("sha256")).otherwise(F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    parents = nodes.where(F.col("n_children") > 0).select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv"))
    return (run.join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv", "own_parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
