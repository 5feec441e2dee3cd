"""A Merkle manifest of a corpus, stored as a persistent tree (Driscoll, Sarnak, Sleator and Tarjan, 1989).

Each source has a tree over its documents, and a top tree combines their roots (the subroots). Nodes are immutable and
reference their children by digest. Updating a leaf creates a new version by path copying: only that leaf's ancestors
are copied, and all other nodes are shared with the original tree.

Trees are partitioned into aligned blocks of fixed height, so a task holds one block at a time for any source size.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import task_rows, with_ranks, with_running_total
from lapwright.sources.literal import create_literal_df
from lapwright.sources.publishing import resolve_output_folder, publish_atomically
from lapwright.sources.scratch import stage, stage_lookup

TOP_TREE_ID = -1

_DIGEST_LIST_TYPE = pa.list_(pa.string())
_NODE_KEYS = ("tree", "level", "position")
_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_NODE_KEYS, "height"), pa.int64()),
        "digest": pa.string(),
        "children": _DIGEST_LIST_TYPE,
    }
)
_PROOF_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "siblings": _DIGEST_LIST_TYPE}))
_VERSION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leaf": pa.string(),
        "subroot": pa.string(),
        "proof": _PROOF_TYPE,
        "copies": _DIGEST_LIST_TYPE,
    }
)
_HEADER_SCHEMA = (
    "fields array<string>, fan_in int, block_height int, crown_height int, root string"
)
_TABLES = ("leaves", "trees", "nodes")


@dataclass(frozen=True)
class TreeShape:
    """Tree configuration: the columns hashed into each leaf, the branching factor and the levels per block."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_in: int = 3
    block_height: int = 7

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.block_height < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``-`` if null and as ``<byte length>:<UTF-8 bytes>`` otherwise."""
        values = (F.col(name).cast("string") for name in self.fields)
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return F.sha2(F.concat(*encoded), 256)

    def height(self, num_leaves: Column) -> Column:
        """Return the number of levels above the leaves in a tree of the given size."""
        return F.size(F.filter(self._spans(), lambda span: span < num_leaves)).cast(
            "long"
        )

    def ancestor(self, position: Column, levels: Column) -> Column:
        """Return the position of the ancestor ``levels`` above the node at ``position``."""
        return F.call_function("div", position, self._spans()[levels.cast("int")])

    def block(self, level: Column | int = 0) -> Column:
        """Return the index of the block containing ``position`` at ``level``, relative to the block's base level."""
        return self.ancestor(F.col("position"), F.lit(self.block_height) - level).alias(
            "block"
        )

    def _spans(self) -> Column:
        spans = (self.fan_in**level for level in range(63))
        return F.lit([span for span in spans if span < 2**63]).cast("array<long>")


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a corpus. Digests are lowercase hex SHA-256; a node hashes its children's digests as text.

    ``leaves`` has each row's ``doc_id``, ``tree``, ``position`` and ``digest``. ``trees`` has each ``source`` with its
    ``tree``, ``size``, ``height`` and ``subroot``. ``nodes`` has all internal nodes with their ``children``.
    ``crown_height`` is the height of the top tree.
    """

    shape: TreeShape
    leaves: DataFrame
    trees: DataFrame
    nodes: DataFrame
    crown_height: int
    root: str | None

    @classmethod
    def build(cls, docs: DataFrame, shape: TreeShape = TreeShape()) -> "Manifest":
        """Build a manifest of all rows of a table with ``doc_id`` and ``source``.

        Texts are hashed in full and never shuffled. A source's leaves are sorted by id (nulls first), then by digest;
        rows with duplicate ids each get their own leaf. Each group of ``fan_in`` consecutive nodes gets a parent, as
        does a partial last group, until one node remains. Subroots are sorted by source in byte order, nulls first.
        Columns outside the shape's ``fields`` are ignored regardless of name. Empty input gives empty tables and no
        root.
        """
        leaves, trees = _assign_leaf_positions(docs, shape)
        source_nodes = _build_tree_nodes(leaves, shape)
        source_roots = source_nodes.where("level = height").select("tree", "digest")
        subroots = source_roots.union(
            leaves.where("height = 0").select("tree", "digest")
        ).toDF("tree", "subroot")
        trees = stage_lookup(trees.join(subroots, "tree"))

        height = shape.height(F.lit(trees.count()))
        top_leaves = trees.select(
            F.lit(TOP_TREE_ID).cast("long"), "tree", "subroot", height
        )
        top_leaves = top_leaves.toDF("tree", "position", "digest", "height")
        top_nodes = _build_tree_nodes(top_leaves, shape)
        root_df = top_nodes.where("level = height").select("height", "digest")
        root_row = root_df.union(
            top_leaves.where("height = 0").select("height", "digest")
        ).first() or (0, None)
        return cls(
            shape,
            leaves.drop("height"),
            trees,
            source_nodes.union(top_nodes).drop("height"),
            *root_row,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Read a saved manifest."""
        folder = resolve_output_folder(spark, folder)
        *shape_args, top_height, root = spark.read.parquet(f"{folder}/head").first()
        return cls(
            TreeShape(*shape_args),
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES),
            top_height,
            root,
        )

    def save(self, folder: str) -> None:
        """Write the manifest to ``folder``, replacing any existing one."""
        spark = self.leaves.sparkSession
        header = {
            **asdict(self.shape),
            "crown_height": self.crown_height,
            "root": self.root,
        }
        with publish_atomically(spark, folder) as staging_dir:
            create_literal_df(spark, [header], _HEADER_SCHEMA).write.parquet(
                f"{staging_dir}/head"
            )
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{staging_dir}/{name}")

    def proofs(self) -> DataFrame:
        """Return each leaf's inclusion proof as ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per ancestor, from the leaf up: ``slot`` is the index of the child on the path, and
        ``siblings`` holds the digests of the other children.
        """
        return self._walk(
            self.leaves.withColumn("altered", F.lit(None).cast("string"))
        ).drop("copies")

    def versions(self, revised: DataFrame) -> DataFrame:
        """Return the ``proofs`` plus a new tree version for each leaf updated by a ``revised`` row with the same id.

        ``copies`` holds the digests of the new leaf and its copied ancestors, ending with that version's root. It is
        null for unchanged rows. Each version differs from the original tree in that one leaf only.

        Revised rows are ignored if they equal an existing row or have a null or unknown id. If an id has several
        updates, the one with the smallest digest is applied to every leaf with that id.
        """
        incoming = revised.select(
            F.col("doc_id").cast("long"), self.shape.leaf().alias("digest")
        )
        combined = incoming.withColumn("known", F.lit(False)).union(
            self.leaves.select("doc_id", "digest", F.lit(True))
        )
        new_digests = (
            combined.groupBy("doc_id", "digest")
            .agg(F.bool_or("known").alias("known"))
            .where("NOT known")
        )
        updates = stage_lookup(
            new_digests.groupBy("doc_id").agg(F.min("digest").alias("altered"))
        )
        return self._walk(
            salted_join(self.leaves, updates, ["doc_id"], ["tree", "position"], "left")
        )

    def _walk(self, leaves: DataFrame) -> DataFrame:
        """Cogroup each block of leaves with its internal nodes and ancestors, then traverse from each leaf to the root."""
        shape = self.shape
        node = F.struct(*_NODE_KEYS, "digest", "children").alias("node")
        block_nodes = self.nodes.where(F.col("level") <= shape.block_height).where(
            F.col("tree") != TOP_TREE_ID
        )
        shared_nodes = stage_lookup(
            self.nodes.where(
                (F.col("level") > shape.block_height) | (F.col("tree") == TOP_TREE_ID)
            )
        )
        ancestors = salted_join(
            stage(self._paths_above_blocks()),
            shared_nodes,
            _NODE_KEYS,
            ["owner", "block"],
        )
        path_nodes = block_nodes.select(
            "tree", shape.block(F.col("level")), node
        ).union(ancestors.select("owner", "block", node))
        blocks = (
            leaves.select("*", shape.block())
            .groupBy("tree", "block")
            .cogroup(path_nodes.groupBy("tree", "block"))
        )
        paths = blocks.applyInArrow(
            lambda block_leaves, nodes: _copy_paths(block_leaves, nodes, shape.fan_in),
            from_arrow_schema(_VERSION_SCHEMA),
        )
        return paths.withColumn("root", F.lit(self.root).cast("string"))

    def _paths_above_blocks(self) -> DataFrame:
        """Return the node keys of each ``block``'s ancestors in its source tree (``owner``) and in the top tree."""
        shape = self.shape

        def build_path(
            tree: Column, position: Column, base_level: int, height: Column
        ) -> Column:
            levels = F.filter(
                F.sequence(F.lit(0), height), lambda level: level > base_level
            )
            return F.transform(
                levels,
                lambda level: F.struct(
                    tree.cast("long").alias("tree"),
                    level.cast("long").alias("level"),
                    shape.ancestor(position, level - base_level).alias("position"),
                ),
            )

        first_leaves = self.leaves.where(
            F.col("position") % shape.fan_in**shape.block_height == 0
        )
        blocks = salted_join(
            first_leaves.select("tree", shape.block()), self.trees, ["tree"], ["block"]
        )
        path_to_subroot = build_path(
            F.col("tree"), F.col("block"), shape.block_height, F.col("height")
        )
        path_to_root = build_path(
            F.lit(TOP_TREE_ID), F.col("tree"), 0, F.lit(self.crown_height)
        )
        return blocks.select(
            F.col("tree").alias("owner"),
            "block",
            F.inline(F.concat(path_to_subroot, path_to_root)),
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and its proof. The leaf is verified if this equals the manifest's root."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(
            F.array_join(_insert_among_siblings(digest, step), ""), 256
        ),
    )


def get_copied_nodes(versions: DataFrame) -> DataFrame:
    """Return the internal nodes that each version adds to the tree, as ``doc_id``, ``digest`` and ``children``."""

    def build_copied_node(step: Column, level: Column) -> Column:
        child_digest = F.col("copies")[level]
        digest = F.col("copies")[level + 1]
        return F.struct(
            digest.alias("digest"),
            _insert_among_siblings(child_digest, step).alias("children"),
        )

    return versions.where("copies IS NOT NULL").select(
        "doc_id", F.inline(F.transform("proof", build_copied_node))
    )


def _insert_among_siblings(digest: Column, step: Column) -> Column:
    return F.array_insert(step["siblings"], step["slot"] + 1, digest)


def _assign_leaf_positions(
    docs: DataFrame, shape: TreeShape
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their tree, position and tree height, and a table of the trees.

    Leaves are range-partitioned and sorted. Only per-source counts are carried across partitions to compute offsets.
    """
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    sort_cols = ["origin", "doc_id", "digest", "row"]
    row_id = F.monotonically_increasing_id().alias("row")
    hashed = stage(
        docs.select(
            source_key,
            F.col("doc_id").cast("long"),
            shape.leaf().alias("digest"),
            row_id,
        )
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = hashed.repartitionByRange(
        max(shuffle_partitions, math.ceil(hashed.count() / task_rows(docs))), *sort_cols
    )
    ordered = stage(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(
            {"row": row_id, "range": F.spark_partition_id()}
        )
    )

    partition_stats = stage(
        ordered.groupBy("origin", "range").agg(
            F.min("row").alias("first"), F.count("*").alias("size")
        )
    )
    ranked = with_ranks(
        partition_stats.groupBy("origin").agg(F.sum("size").alias("size")),
        [],
        tree=["origin"],
    )
    trees = stage_lookup(
        ranked.withColumns(
            {"tree": F.col("tree") - 1, "height": shape.height(F.col("size"))}
        )
    )
    running_totals = with_running_total(
        partition_stats, ["origin"], ["range"], F.col("size")
    ).drop("size", "total")
    offsets = stage_lookup(salted_join(running_totals, trees, ["origin"], ["range"]))
    with_offsets = salted_join(ordered, offsets, ["origin", "range"], ["row"])
    leaves = with_offsets.selectExpr(
        "doc_id", "tree", "before + row - first AS position", "digest", "height"
    )
    return stage(leaves), trees.select("origin.source", "tree", "size", "height")


def _build_tree_nodes(inputs: DataFrame, shape: TreeShape) -> DataFrame:
    """Build all internal nodes above the input leaves. The roots of one tier of blocks are the inputs to the next."""
    tiers = [
        create_literal_df(inputs.sparkSession, [], from_arrow_schema(_NODE_SCHEMA))
    ]
    for base_level in range(
        0, inputs.select(F.max("height")).first()[0] or 0, shape.block_height
    ):
        pending = inputs.where(F.col("height") > base_level).select(
            "tree", "position", "digest", "height", shape.block()
        )
        hashed = pending.groupBy("tree", "block").applyInArrow(
            lambda block: _hash_block(block, shape, base_level),
            from_arrow_schema(_NODE_SCHEMA),
        )
        tiers.append(stage(hashed))
        inputs = tiers[-1].where(F.col("level") == base_level + shape.block_height)
    return reduce(DataFrame.union, tiers)


def _hash_block(block: pa.Table, shape: TreeShape, base_level: int) -> pa.Table:
    block = block.sort_by("position")
    tree, first_position, height = (
        block[name][0].as_py() for name in ("tree", "position", "height")
    )
    digests, nodes = block["digest"].to_pylist(), []
    for level in range(
        base_level + 1, min(base_level + shape.block_height, height) + 1
    ):
        child_groups = [
            digests[start : start + shape.fan_in]
            for start in range(0, len(digests), shape.fan_in)
        ]
        digests, first_position = [
            _hash_children(children) for children in child_groups
        ], first_position // shape.fan_in
        nodes += [
            (tree, level, position, height, *node)
            for position, node in enumerate(zip(digests, child_groups), first_position)
        ]
    return pa.table(list(zip(*nodes)), schema=_NODE_SCHEMA)


def _copy_paths(leaves: pa.Table, path_nodes: pa.Table, fan_in: int) -> pa.Table:
    nodes_by_key = (
        {
            tuple(node[name] for name in _NODE_KEYS): node
            for node in path_nodes["node"].to_pylist()
        }
        if len(path_nodes)
        else {}
    )

    def iter_ancestors(tree: int, position: int) -> Iterator[tuple[int, dict]]:
        for level in count(1):
            position, slot = divmod(position, fan_in)
            if (tree, level, position) not in nodes_by_key:
                return
            yield slot, nodes_by_key[tree, level, position]

    tree, rows = leaves["tree"][0].as_py(), []
    top_path = list(iter_ancestors(TOP_TREE_ID, tree))
    for leaf in leaves.to_pylist():
        source_path = list(iter_ancestors(tree, leaf["position"]))
        proof = [
            (slot, node["children"][:slot] + node["children"][slot + 1 :])
            for slot, node in source_path + top_path
        ]
        copies = leaf["altered"] and [leaf["altered"]]
        for slot, siblings in proof if copies else ():
            copies.append(
                _hash_children([*siblings[:slot], copies[-1], *siblings[slot:]])
            )
        subroot = source_path[-1][1] if source_path else leaf
        rows.append((leaf["doc_id"], leaf["digest"], subroot["digest"], proof, copies))
    return pa.table(list(zip(*rows)), schema=_VERSION_SCHEMA)


def _hash_children(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()
