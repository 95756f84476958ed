"""Merkle manifest: one digest that commits to a whole dataset, plus an inclusion proof per row.

Digests are lower-case hex SHA-256, and each node hashes its children's concatenated hex digests.
Each source has a tree of its rows, ordered by id, whose root is the source's *subroot*. The
subroots, ordered bytewise by source with nulls first, form the tree that yields the overall *root*.

A leaf's position comes from a rank query on its source's id bitmap. The rest is computed directly:
node ``n`` goes in slot ``n mod arity`` of *run* (sibling group) ``n div arity``. Each level is thus
one group-by with at most ``arity`` rows per group, whatever the source size. Document text is
never shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from sitetally.llm.bitmap_rank import with_row_numbers, with_ranks
from sitetally.llm.tasks import quote_identifier
from sitetally.runtime import materialize, releasing_intermediates
from sitetally.sources.folders import Folder

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEADER_FILE = "manifest.json"
# One step per hash from leaf to root, holding the digests of the left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"
PROOF_COLUMNS = ("doc_id", "source", "place", "leaf", "subroot", "root", "proof")


def leaf_digest(*values: Column) -> Column:
    """Hash the values, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""

    def add_length_prefix(value: Column) -> Column:
        text = value.cast("string")
        return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))

    return sha2(concat(*map(add_length_prefix, values)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a proof. It matches the manifest's only if the leaf is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, from leaf to root and from left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


@dataclass(frozen=True)
class ManifestHeader:
    """The only metadata that must be trusted to verify a row.

    It is written last, so a partially written manifest has no header.
    """

    root: str | None
    arity: int
    fields: Sequence[str]
    row_levels: int
    source_levels: int


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: a header plus one Parquet table of sibling groups per tree level."""

    folder: Folder
    head: ManifestHeader

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        folder = Folder(spark, path)
        return cls(folder, ManifestHeader(**json.loads(folder.read_text(HEADER_FILE))))

    def proofs(self) -> DataFrame:
        """Return one row per leaf, with ``PROOF_COLUMNS`` followed by any passthrough columns."""
        source_tree = self._trees("sources", self.head.source_levels)
        row_trees = self._trees("rows", self.head.row_levels)
        subroots_df = source_tree.descend(
            source_tree.tops().withColumn("proof", array().cast(PROOF_TYPE))
        )
        leaves_df = row_trees.descend(
            subroots_df.select("row.tree", "row.level", "digest", "proof")
        )
        return leaves_df.select(
            "row.doc_id",
            "row.source",
            "place",
            col("digest").alias("leaf"),
            col("top").alias("subroot"),
            lit(self.head.root).cast("string").alias("root"),
            "proof",
            *(
                col("row")[name].alias(name)
                for name in leaves_df.schema["row"].dataType.names[2:]
            ),
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each changed ``doc_id`` and its ``change`` type: added, removed or altered."""
        leaves_df = self._trees("rows", 1).runs(0).select(inline("slots"))
        expected_df = leaves_df.select("row.doc_id", "digest", lit(-1).alias("copies"))
        leaf = leaf_digest(*(col(quote_identifier(name)) for name in self.head.fields))
        actual_df = docs.select(col("doc_id").cast("long"), leaf, lit(1))
        has_added = F.max("copies") > 0
        has_removed = F.min("copies") < 0
        change_type = (
            when(has_added & has_removed, "altered")
            .when(has_added, "added")
            .otherwise("removed")
        )
        return (
            expected_df.union(actual_df)
            .groupBy("doc_id", "digest")
            .agg(F.sum("copies").alias("copies"))
            .where(col("copies") != 0)
            .groupBy("doc_id")
            .agg(change_type.alias("change"))
        )

    def _trees(self, name: str, levels: int) -> "_Trees":
        return _Trees(self.folder.child(name), levels, self.head.arity)


@releasing_intermediates()
def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    arity: int = ARITY,
    carry: Sequence[str] = (),
) -> Manifest:
    """Write a manifest for ``docs`` to a new folder, hashing ``fields`` into each leaf.

    Every row becomes a leaf, including duplicates. Null and empty fields hash differently. Within
    a source, rows are ordered by id with nulls first, and ties are broken by leaf digest. A
    single-row source has its leaf as its subroot, a single subroot is the root, and an empty table
    has no root. Other columns are ignored, unless listed in ``carry`` to be passed through.
    """
    if arity < 2:
        raise ValueError("a node needs at least two children")
    folder = Folder(docs.sparkSession, path)
    passthrough_cols = [
        quote_identifier(name) for name in carry if name.lower() not in PROOF_COLUMNS
    ]
    doc_id = col("doc_id").cast("long").alias("doc_id")
    source = col("source").cast("string")
    leaves_df = docs.select(
        # Non-null tree key that preserves the sort order of the sources.
        coalesce(concat(lit("+"), source), lit("")).alias("tree"),
        doc_id,
        leaf_digest(*(col(quote_identifier(name)) for name in fields)).alias("digest"),
        struct(doc_id, source.alias("source"), *passthrough_cols).alias("row"),
    )
    ranked_df = with_ranks(materialize(leaves_df), "tree", "doc_id", "digest")
    row_trees = _Trees.grow(
        folder.child("rows"),
        ranked_df.withColumnsRenamed({"rank": "place", "size": "width"}),
        arity,
    )

    subroots_df = with_row_numbers(row_trees.tops(), ["tree"])
    nodes_df = subroots_df.select(
        lit("").alias("tree"),
        col("number").alias("place"),
        lit(subroots_df.count()).cast("long").alias("width"),
        "digest",
        struct("tree", "level").alias("row"),
    )
    source_tree = _Trees.grow(folder.child("sources"), nodes_df, arity)
    (root,) = source_tree.tops().select("digest").first() or [None]
    header = ManifestHeader(
        root, arity, list(fields), row_trees.levels, source_tree.levels
    )
    folder.publish_text(HEADER_FILE, json.dumps(asdict(header)))
    return Manifest(folder, header)


@dataclass(frozen=True)
class _Trees:
    """A forest of Merkle trees, stored as one table per level.

    A node has a ``tree`` key, a position (``place``) among the ``width`` nodes of its level, and a
    ``digest``. A run is a sibling group: it has the child nodes in ``slots``, the ``width`` of
    their level, and their parent's position and digest.
    """

    folder: Folder
    levels: int
    arity: int

    @classmethod
    def grow(cls, folder: Folder, leaves_df: DataFrame, arity: int) -> Self:
        """Build and write the trees bottom-up. Leaf nodes must also have a ``row`` column."""
        trees = cls(folder, 1, arity)
        trees._write(0, leaves_df, ["digest", "row"])
        max_width = trees.runs(0).agg(F.max("width")).first()[0] or 0
        while arity**trees.levels < max_width:
            non_root_df = trees.runs(trees.levels - 1).where(col("width") > arity)
            nodes_df = non_root_df.withColumn(
                "width", expr(f"(width - 1) div {arity} + 1")
            )
            trees._write(trees.levels, nodes_df, ["digest"])
            trees = cls(folder, trees.levels + 1, arity)
        return trees

    def runs(self, level: int) -> DataFrame:
        return self.folder.spark.read.parquet(f"{self.folder.path}/level-{level}")

    def tops(self) -> DataFrame:
        """Return each ``tree`` with its highest ``level`` and its root ``digest``."""
        roots_per_level = (
            self.runs(level)
            .where(col("width") <= self.arity)
            .select("tree", lit(level).alias("level"), "digest")
            for level in range(self.levels)
        )
        return reduce(DataFrame.union, roots_per_level)

    def descend(self, roots_df: DataFrame) -> DataFrame:
        """Extend each root's ``proof`` top-down and return every leaf with its proof and ``top``.

        Proofs are joined to whole sibling groups before the slots are exploded, so the leaf
        proofs, which make up most of the data, are never shuffled.
        """
        root_nodes_df = roots_df.withColumns(
            {"place": lit(0).cast("long"), "top": col("digest")}
        )
        common_cols = ["tree", "place", "top", "proof"]
        nodes_df = root_nodes_df.limit(0)
        slot, digests = col("slot"), col("digests")
        step = struct(
            array_join(F.slice(digests, 1, slot), "").alias("left"),
            array_join(F.slice(digests, slot + 2, self.arity), "").alias("right"),
        )
        proof = when(col("width") > 1, concat(array(step), "proof"))
        for level in reversed(range(self.levels)):
            parents_df = nodes_df.select(common_cols).union(
                root_nodes_df.where(col("level") == level).select(common_cols)
            )
            nodes_df = (
                self.runs(level)
                .join(parents_df, ["tree", "place"])
                .withColumn("digests", col("slots.digest"))
                .select(
                    *common_cols,
                    "width",
                    "digests",
                    posexplode("slots").alias("slot", "node"),
                )
                .withColumn("place", col("place") * self.arity + slot)
                .withColumn("proof", proof.otherwise(col("proof")))
                .select(*common_cols, "node.*")
            )
        return nodes_df

    def _write(self, level: int, nodes_df: DataFrame, payload_cols: list[str]) -> None:
        slot = (col("place") % self.arity).cast("int")
        nodes_by_slot = map_from_entries(
            collect_list(struct(slot, struct(payload_cols)))
        ).alias("keyed")
        slots = transform(
            sequence(lit(0), size("keyed") - 1), lambda n: col("keyed")[n]
        )
        child_digests = array_join("slots.digest", "")
        (
            nodes_df.groupBy(
                "tree", expr(f"place div {self.arity}").alias("place"), "width"
            )
            .agg(nodes_by_slot)
            .select("tree", "place", "width", slots.alias("slots"))
            .withColumn(
                "digest",
                when(col("width") > 1, sha2(child_digests, 256)).otherwise(
                    child_digests
                ),
            )
            .write.parquet(f"{self.folder.path}/level-{level}", compression="zstd")
        )
