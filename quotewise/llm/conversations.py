"""Find what conversations share: the tree of their common beginnings.

Turns get numbers from a dictionary, so a conversation is a list of numbers.
Distinct lists are sorted and cut into shards of neighbours. Each shard grows a
ternary search tree, medians first, which keeps the search for a turn among many
short, and adds up members, leaves and savings from the last node made to the
first. Only nodes on a shard's first and last list can go on in another shard;
their sums so far move into a next round, with far fewer lists, until one shard
holds all that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import broadcast_if_small, materialise

#: Turns of a shard; it takes MIN_LISTS lists however long they are.
SHARD_TURNS = 20_000
MIN_LISTS = 8
NO_ENDS = sha256(b"").hexdigest()

#: What is known of a node besides its path: conversations and the smallest of
#: them, finished children, leaves and savings below it, and the hash of the
#: conversations that end there.
_SUMS = "depth int, convs bigint, least bigint, children bigint, leaves bigint, saved bigint, ends string"
LISTS = f"ids array<bigint>, sizes array<bigint>, marks array<struct<{_SUMS}>>"
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_bytes bigint, ends_sha256 string, node binary, parent binary"
)


class TernaryTree:
    """A trie whose children of a node are a binary search tree over turn numbers.

    Nodes are numbered as they are made, so a node comes after its parent. Node 0
    is the root, which has no turn.
    """

    def __init__(self):
        self.turn, self.low, self.high, self.below, self.parent = [-1], [-1], [-1], [-1], [-1]
        self.depth, self.size = [0], [0]

    def _made(self, turn: int, size: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.low, -1), (self.high, -1), (self.below, -1),
            (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, ids: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a list of turns, from the root to its end."""
        path, node = [0], 0
        for turn, size in zip(ids, sizes, strict=True):
            links, at = self.below, node
            while links[at] >= 0:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                new = self._made(turn, size, node)
                links[at] = new
                at = new
            node = at
            path.append(node)
        return path


def medians_first(n: int) -> Iterator[int]:
    """The places of a sorted list, the middle one before those of each half."""
    halves = [(0, n)]
    for a, b in halves:
        if a < b:
            middle = (a + b) // 2
            yield middle
            halves += [(a, middle), (middle + 1, b)]


def _grow(lists: list[dict], final: bool, known: bool) -> tuple[list[tuple], list[tuple]]:
    """Nodes that are complete, and the lists of the next round.

    ``known``: nodes have been in an earlier round, so that children finished
    there look for them by the hash of their path.
    """
    tree = TernaryTree()
    paths = {}
    marks = []
    for i in medians_first(len(lists)):
        path = tree.insert(lists[i]["ids"], lists[i]["sizes"])
        marks += [(path[m["depth"]], m) for m in lists[i]["marks"]]
        if i in (0, len(lists) - 1):
            paths[i] = path
    count = len(tree.turn)
    convs, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    least: list[int | None] = [None] * count
    ends: list[str | None] = [None] * count
    for node, m in marks:
        convs[node] += m["convs"]
        children[node] += m["children"]
        leaves[node] += m["leaves"]
        saved[node] += m["saved"]
        ends[node] = ends[node] or m["ends"]
        if m["least"] is not None:
            least[node] = m["least"] if least[node] is None else min(least[node], m["least"])
    open_nodes = set() if final else {*paths[0], *paths[len(lists) - 1]}
    for node in range(count - 1, -1, -1):
        if node in open_nodes:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * tree.size[node]
        if node:
            up = tree.parent[node]
            convs[up] += convs[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    keys: dict[int, bytes] = {}
    for node in range(count) if known else sorted(open_nodes):
        before = keys[tree.parent[node]] if node else b""
        keys[node] = blake2b(before + tree.turn[node].to_bytes(8, "little", signed=True), digest_size=16).digest()
    nodes = []
    for node in range(count):
        if node in open_nodes:
            continue
        up = tree.parent[node]
        waits = up in open_nodes
        nodes.append((
            least[node], tree.depth[node], None if waits or not node else least[up], convs[node], children[node],
            leaves[node], saved[node], ends[node] or NO_ENDS, keys.get(node), keys[up] if waits else None,
        ))
    rest, told = [], set()
    for i in sorted(paths) if open_nodes else ():
        sums = [
            dict(depth=d, convs=convs[n], least=least[n], children=children[n], leaves=leaves[n], saved=saved[n], ends=ends[n])
            for d, n in enumerate(paths[i])
            if n not in told
        ]
        told.update(paths[i])
        if sums:
            rest.append((lists[i]["ids"], lists[i]["sizes"], sums))
    return nodes, rest


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int | None) -> Iterator[list[dict]]:
    """Sorted lists in runs of about so many turns, or all in one."""
    shard, turns = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            for row in batch.slice(start, 1000).to_pylist():
                if shard_turns and turns >= shard_turns and len(shard) >= MIN_LISTS:
                    yield shard
                    shard, turns = [], 0
                shard.append(row)
                turns += len(row["ids"]) + 1
    if shard:
        yield shard


def _round(lists: DataFrame, parts: int, shard_turns: int, known: bool) -> DataFrame:
    """Nodes and remaining lists of one round; the columns of the other are null.

    One part is a single shard, after which nothing remains.
    """
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(f"{NODES}, {LISTS}")
    arrow = pa.schema([(f.name, t) for f, t in zip(schema.fields, _arrow_types(), strict=True)])
    n_nodes, n_lists = len(StructType.fromDDL(NODES)), len(StructType.fromDDL(LISTS))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_turns if parts > 1 else None):
            nodes, rest = _grow(shard, parts == 1, known)
            rows = [(*n, *[None] * n_lists) for n in nodes] + [(*[None] * n_nodes, *r) for r in rest]
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at : at + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    dealt = lists.repartitionByRange(parts, "ids") if parts > 1 else lists.coalesce(1)
    return materialise(dealt.sortWithinPartitions("ids").mapInArrow(grow, schema), "prefix-round")


def _arrow_types() -> list[pa.DataType]:
    whole = pa.int64()
    sums = [("depth", pa.int32()), *((n, whole) for n in ("convs", "least", "children", "leaves", "saved")), ("ends", pa.string())]
    return [*[whole] * 7, pa.string(), pa.binary(), pa.binary(), pa.list_(whole), pa.list_(whole), pa.list_(pa.struct(sums))]


def merge_prefixes(lists: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of all lists (columns ids, sizes and marks), in as many rounds as needed.

    A shard leaves two lists at most of MIN_LISTS or more, so rounds grow with the
    logarithm of the number of lists.
    """
    most = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds, parts = [], 2
    while parts > 1:
        n, turns = lists.agg(F.count("*"), F.coalesce(F.sum(F.size("ids") + 1), F.lit(0))).first()
        parts = max(1, min(turns // shard_turns + 1, n // MIN_LISTS, most))
        done = _round(lists, parts, shard_turns, known=bool(rounds))
        rounds.append(done.where("conv_id is not null").drop("ids", "sizes", "marks"))
        lists = done.where("ids is not null").select("ids", "sizes", "marks")
    nodes = rounds[0]
    for more in rounds[1:]:
        nodes = nodes.unionByName(more)
    found = nodes.where("parent is null")
    if len(rounds) > 1:
        # Nodes that were on the edge of a shard: few for each shard.
        edges = materialise(nodes.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("up")), "prefix-edges")
        waiting = nodes.where("parent is not null").join(broadcast_if_small(edges), "parent")
        found = found.unionByName(waiting.withColumn("parent_conv_id", F.col("up")).drop("up"))
    return found.drop("node", "parent")


def _ends_hashes(members: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``conv`` of each ``least``.

    Ranges of the sorted members are joined to text first. A group's hash then
    reads its few pieces in order, without holding them.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, conv = batch.column("least").to_pylist(), batch.column("conv").to_pylist()
            cuts = [0, *(i for i in range(1, len(group)) if group[i] != group[i - 1]), len(group)]
            spans = list(zip(cuts[:-1], cuts[1:], strict=True)) if group else []
            columns = [[group[a] for a, _ in spans], [conv[a] for a, _ in spans], [",".join(map(str, conv[a:b])) for a, b in spans]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["least", "conv", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for least, piece in zip(batch.column("least").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                if least == group:
                    state.update(b",")
                else:
                    done += [(group, state.hexdigest())] if state else []
                    group, state = least, sha256()
                state.update(piece.encode())
            yield hashed(done)
        if state:
            yield hashed([(group, state.hexdigest())])

    def hashed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["least", "ends"])

    order = ["least", "conv"]
    pieces = members.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "least bigint, conv bigint, piece string")
    return pieces.repartition("least").sortWithinPartitions(*order).mapInArrow(digest, "least bigint, ends string")


def _turn_lists(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """One row a conversation: conv, the numbers of its turns and their bytes."""
    said = F.struct(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(a) for c, a in ((role, "role"), (text, "text"))])
    told = turns.where(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("bigint").alias("conv"), F.col(f"`{order}`").alias("place"), said.alias("said")
    )
    marked = F.concat(F.length("said.role").cast("string"), F.lit(":"), F.col("said.role"), F.col("said.text"))
    hashed = materialise(
        told.select("conv", "place", F.unhex(F.sha2(marked, 256)).alias("hash"), F.octet_length("said.text").cast("bigint").alias("size")), "turns"
    )
    dictionary = materialise(hashed.groupBy("hash").agg(F.count("*").alias("n")).select("hash", F.monotonically_increasing_id().alias("id")), "turn-ids")
    listed = hashed.join(dictionary, "hash").groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("place", "id", "size"))).alias("turns"))
    return listed.select("conv", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def shared_prefixes(
    turns: DataFrame, *, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """The tree of common beginnings of all conversations, one row a node.

    A node is a distinct sequence of first turns (role and text); the root has
    none. Columns: ``conv_id``, the smallest conversation that begins so; depth,
    its turns; parent_conv_id; n_convs, such conversations; n_children; n_leaves,
    nodes without children below it or itself; saved_bytes, the text bytes that
    storing each shared turn once saves in its subtree; ends_sha256, a hash of the
    conversations that end there, ascending and comma-joined.

    Turns are ordered by ``order``, null first; turns at the same place stand in a
    fixed order of no meaning, and repeated rows are turns of their own. A null
    role or text is empty. Rows without a conversation are left out.
    ``conversations`` may name further ones in a column like ``key``; without turns
    they end at the root. No conversations, no nodes. A conversation is held whole
    as 24 bytes a turn.
    """
    lists = _turn_lists(turns, key, order, role, text)
    if conversations is not None:
        every = conversations.select(F.col(f"`{key}`").cast("bigint").alias("conv")).dropna().distinct()
        none = F.array().cast("array<bigint>")
        lists = lists.join(every, "conv", "full").select("conv", *[F.coalesce(c, none).alias(c) for c in ("ids", "sizes")])
    lists = materialise(lists, "turn-lists")
    distinct = materialise(lists.groupBy("ids").agg(F.first("sizes").alias("sizes"), F.count("*").alias("convs"), F.min("conv").alias("least")), "distinct-lists")
    alike = distinct.where("convs > 1")
    members = lists.select("ids", "conv").join(alike.select("ids", "least"), "ids").select("least", "conv")
    single = distinct.where("convs = 1").withColumn("ends", F.sha2(F.col("least").cast("string"), 256))
    ended = single.unionByName(alike.join(_ends_hashes(members), "least").select(*single.columns))
    zero = F.lit(0).cast("bigint")
    mark = F.struct(
        F.size("ids").alias("depth"), "convs", "least", zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), "ends"
    )
    return merge_prefixes(materialise(ended.select("ids", "sizes", F.array(mark).alias("marks")), "prefix-lists"), shard_turns)
