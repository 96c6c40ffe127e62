"""Build a Merkle manifest: a root digest for the corpus and an inclusion proof for every row.

Each group of documents (by default, a language) forms a tree, and the group roots form a top-level
tree. Trees are split into *tiles*, subtrees of a few levels that are hashed by a single task. The
tile roots of one tier are the input nodes of the next, so a trillion rows need four tiers. Proofs
are then propagated top-down, one row per tile. Texts are hashed map-side, so only digests are
shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    when,
)

from tickloom.functions.columns import named_column
from tickloom.functions.partitions import lookup
from tickloom.llm import midstates
from tickloom.llm.corpus import materialize_stage
from tickloom.sources.scratch import release_materialized

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# ``count`` is the number of nodes in this tier of the ``tree``. Leaves also have a ``doc_id`` and an
# optional ``presented`` digest. For a group root, ``subtree`` identifies the group's tree.
_NODE_SCHEMA = """
    tree string, position long, count long, digest string, doc_id long, presented string,
    subtree string"""
_PROOF_SCHEMA = "siblings array<string>, slots array<int>, subroot string, root string, folded_root string"


@dataclass(frozen=True)
class TreeShape:
    """Children per parent (``arity``) and levels per tile (``tile_levels``, which bounds task size)."""

    arity: int = 2
    tile_levels: int = 10

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                "a parent needs two children or more, and a tile at least one level"
            )

    @property
    def tile_nodes(self) -> int:
        return self.arity**self.tile_levels


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte count>:<text>``, or ``-`` if null."""
    string_cols = (named_column(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_cols
    )
    return sha2(concat(*(coalesce(part, lit("-")) for part in length_prefixed)), 256)


def build_manifest(
    docs: DataFrame,
    presented_cols: Mapping[str, str] | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    group_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``leaf`` digest, group ``subroot``, corpus ``root`` and inclusion proof.

    Leaves are sorted by ``doc_id`` within a group, and groups by the bytes of their name. Each level
    hashes chunks of ``arity`` nodes, including a trailing chunk of one, until a single node remains.
    For each level, the proof holds the chunk's other nodes in ``siblings`` and the node's own index
    in ``slots``.

    ``presented_cols`` maps fields to columns holding their values in a copy of the corpus that is
    to be verified. ``folded_root`` is the root recomputed from those values and the proof, and
    ``verified`` is true if it equals ``root``.

    Null and empty fields hash differently, null ids and the null group sort first, and long texts
    are not truncated. Ties on id are broken by leaf digest, and each duplicate row gets its own leaf.
    Other columns are ignored, and empty input yields empty output.
    """
    leaves = materialize_stage(
        _build_leaves(docs, presented_cols or {}, fields, group_col)
    )
    lower_tiers = _build_tiers(leaves, ["doc_id", "digest", "presented", "copy"], shape)
    release_materialized(leaves)

    group_roots = lower_tiers[-1].withColumns({"subtree": col("tree"), "tree": lit("")})
    upper_tiers = _build_tiers(group_roots, ["subtree"], shape)
    root_proof = upper_tiers[-1].withColumns(
        {
            "siblings": array().cast("array<string>"),
            "slots": array().cast("array<int>"),
            **dict.fromkeys(("subroot", "root"), col("digest")),
        }
    )
    subroot_proofs = _propagate_proofs(root_proof, upper_tiers[:-1], shape).withColumns(
        {
            "tree": col("subtree"),
            "position": lit(0).cast("long"),
            "subroot": col("digest"),
        }
    )
    return _propagate_proofs(subroot_proofs, lower_tiers[:-1], shape).select(
        "doc_id",
        col("digest").alias("leaf"),
        "subroot",
        "root",
        "siblings",
        "slots",
        "folded_root",
        (col("folded_root") == col("root")).alias("verified"),
    )


def verify_documents(
    docs_with_proofs: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Check each row's inclusion proof and return its ``doc_id`` and a ``verified`` flag.

    Only a trusted ``root`` is needed from the manifest, and there is no shuffle. Rows with a missing
    or malformed proof fail verification. Rows are hashed as in :func:`build_manifest`.
    """

    @arrow_udf("boolean")
    def verify_proofs(
        leaves: pa.Array, slots: pa.Array, siblings: pa.Array
    ) -> pa.Array:
        def is_valid_proof(leaf: str, *proof: list | None) -> bool:
            try:
                return (
                    midstates.fold(leaf.encode(), midstates.restore_path(*proof))
                    == root
                )
            except (TypeError, ValueError):
                return False

        columns = (column.to_pylist() for column in (leaves, slots, siblings))
        return pa.array(list(map(is_valid_proof, *columns)), pa.bool_())

    verified = verify_proofs(leaf_digest(fields), "slots", "siblings")
    return docs_with_proofs.select("doc_id", verified.alias("verified"))


def _build_leaves(
    docs: DataFrame,
    presented_cols: Mapping[str, str],
    fields: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Compute leaf digests. ``copy`` is a tiebreaker that lets duplicates span range partitions."""
    is_modified = lit(False)
    for name, presented_col in presented_cols.items():
        is_modified |= ~equal_null(
            *(named_column(n).cast("string") for n in (name, presented_col))
        )
    presented_digest = leaf_digest([presented_cols.get(name, name) for name in fields])
    tree_key = concat(lit("+"), named_column(group_col).cast("string"))
    return docs.select(
        coalesce(tree_key, lit("")).alias("tree"),
        col("doc_id").cast("long"),
        leaf_digest(fields).alias("digest"),
        when(is_modified, presented_digest).alias("presented"),
        lit(None).cast("string").alias("subtree"),
        monotonically_increasing_id().alias("copy"),
    )


def _build_tiers(
    nodes: DataFrame, sort_cols: Sequence[str], shape: TreeShape
) -> list[DataFrame]:
    """Build tiers bottom-up, from ``nodes`` ordered by ``sort_cols`` to a single root per tree."""

    def compute_tile_root(tile: pa.Table) -> pa.Table:
        tile, digest, _ = _build_tile_subtree(tile, shape)
        (first_node,) = tile.slice(0, 1).to_pylist()
        tile_root = {
            "tree": first_node["tree"],
            "position": first_node["position"] // shape.tile_nodes,
            "count": -(-first_node["count"] // shape.tile_nodes),
            "digest": digest,
        }
        return pa.Table.from_pylist([tile_root], tile.schema)

    bottom_tier, max_nodes = _assign_positions(nodes, sort_cols)
    tiers = [bottom_tier]
    while max_nodes > 1 or len(tiers) == 1:
        tiers.append(
            materialize_stage(
                _group_by_tile(tiers[-1], shape).applyInArrow(
                    compute_tile_root, _NODE_SCHEMA
                )
            )
        )
        max_nodes = -(-max_nodes // shape.tile_nodes)
    return tiers


def _propagate_proofs(
    proofs: DataFrame, tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Propagate proofs from the nodes above the last tier down to the nodes of the first tier."""

    def build_tile_proofs(tile: pa.Table, tile_root: pa.Table) -> pa.Table:
        tile, _, levels = _build_tile_subtree(tile, shape)
        (tile_root,) = tile_root.to_pylist()
        root_path = midstates.restore_path(tile_root["slots"], tile_root["siblings"])
        paths = midstates.build_proof_paths(levels, shape.arity, root_path)
        presented_digests = (
            pc.coalesce(tile["presented"], tile["digest"]).cast(pa.binary()).to_pylist()
        )
        proof_columns = {
            "siblings": pa.array(
                [[s.siblings for s in p] for p in paths], pa.list_(pa.string())
            ),
            "slots": pa.array(
                [[s.place for s in p] for p in paths], pa.list_(pa.int32())
            ),
            **{
                name: pa.repeat(tile_root[name], len(tile))
                for name in ("subroot", "root")
            },
            "folded_root": list(map(midstates.fold, presented_digests, paths)),
        }
        return pa.table(dict(zip(tile.column_names, tile.columns)) | proof_columns)

    for nodes in reversed(tiers):
        tile_roots = proofs.groupBy("tree", "position")
        proofs = (
            _group_by_tile(nodes, shape)
            .cogroup(tile_roots)
            .applyInArrow(build_tile_proofs, f"{_NODE_SCHEMA}, {_PROOF_SCHEMA}")
        )
    return proofs


def _assign_positions(
    nodes: DataFrame, sort_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the nodes with their ``position`` within their tree, and the size of the largest tree.

    Nodes are range-partitioned and numbered within each partition, so the cumulative sum only
    processes one row per partition and tree.
    """
    sorted_nodes = nodes.repartitionByRange("tree", *sort_cols).sortWithinPartitions(
        "tree", *sort_cols
    )
    index_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    payload_cols = ("digest", "doc_id", "presented", "subtree")
    indexed_nodes = materialize_stage(
        sorted_nodes.withColumns(index_cols).select("tree", *index_cols, *payload_cols)
    )

    size = col("size")
    tree_window = Window.partitionBy("tree")
    preceding_count = F.sum(size).over(tree_window.orderBy("range")) - size
    offsets = materialize_stage(
        indexed_nodes.groupBy("tree", "range")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .withColumns(
            {
                "shift": preceding_count - col("first"),
                "count": F.sum(size).over(tree_window),
            }
        )
    )
    position = (col("serial") + col("shift")).alias("position")
    positioned_nodes = lookup(indexed_nodes, offsets, ["tree", "range"]).select(
        "tree", position, "count", *payload_cols
    )
    return positioned_nodes, offsets.agg(F.max("count")).first()[0] or 0


def _group_by_tile(nodes: DataFrame, shape: TreeShape) -> GroupedData:
    tiled_nodes = nodes.withColumn("tile", expr(f"position div {shape.tile_nodes}"))
    return tiled_nodes.groupBy("tree", "tile")


def _build_tile_subtree(
    tile: pa.Table, shape: TreeShape
) -> tuple[pa.Table, bytes, list[list[midstates.ProofSlot]]]:
    """Return the sorted tile, its root digest and its proof slots by level.

    The subtree always has ``tile_levels`` levels, unless it is its tree's only tile in this tier.
    """
    tile = tile.drop("tile").sort_by("position")
    min_levels = shape.tile_levels if tile["count"][0].as_py() > shape.tile_nodes else 0
    digests = tile["digest"].cast(pa.binary()).to_pylist()
    return tile, *midstates.build_tree(digests, shape.arity, min_levels)
