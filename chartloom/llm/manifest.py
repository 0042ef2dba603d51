"""A Merkle tree manifest of a corpus: a root digest, an inclusion proof per row, and a version per changed row.

Each group of rows, such as a language, has a tree with leaves ordered by id, and a top-level tree combines the group
roots. Each internal node is the SHA-256 of up to eight child digests, all encoded as lower-case hexadecimal.

Trees are partitioned into aligned blocks of a few levels, and no task holds more than a few blocks. Block roots are
computed bottom-up, one tier at a time. A top-down pass then gives each block its proof path (`spine`), the sibling
digests on its path to the root. The tree is persistent (Driscoll, Sarnak, Sleator and Tarjan, 1989): updating a leaf
creates a version by path copying and shares all other nodes. Ancestors above the block are recomputed from its proof
path in the same task, so versions are computed independently even though they all copy the root.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.sql import cols, case_when
from chartloom.llm.corpus import Columns, map_batches, checkpoint_rows
from chartloom.operators.joins import salted_lookup_join, union_all
from chartloom.operators.ordered import (
    CUTS_PER_SHUFFLE_PARTITION,
    SLICE_ROWS_SETTING,
    with_row_number,
)
from chartloom.session import settings
from chartloom.sources.concurrency import get_shuffle_partitions
from chartloom.sources.store import TableStore, open_store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

# One entry per level from leaf to root, holding the concatenated digests of the left and right siblings.
_PROOF_PATH_TYPE = "array<struct<left string, right string>>"
_BLOCK_KEYS = ["tree", "block"]

Path = list[tuple[str, str]]


def leaf_digest(*values: Column) -> Column:
    """Return the SHA-256 of the values cast to strings, each encoded as `<byte length>:<value>`, or `-` if null."""
    texts = (value.cast("string") for value in values)
    return F.sha2(
        F.concat(
            *(
                F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                for t in texts
            )
        ),
        256,
    )


def compute_leaves(
    docs: DataFrame,
    *extra_cols: Column,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
) -> DataFrame:
    """Return doc_id, the `tree` name, the `leaf` digest of `fields`, and any `extra_cols` for each row."""
    tree = F.coalesce(F.concat(F.lit(":"), docs[group].cast("string")), F.lit(""))
    leaf = leaf_digest(*(docs[name] for name in fields))
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        tree.alias("tree"),
        leaf.alias("leaf"),
        *extra_cols,
    )


def root_from_proof_sql(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof, to verify a row against a trusted root alone."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.left, node, step.right), 256))"


@dataclass(frozen=True)
class Manifest:
    """A store of ordered `leaves` and block proof paths (`spines`), from which every node can be reconstructed."""

    store: TableStore

    @classmethod
    def build(
        cls, leaves: DataFrame, out: str | None = None, block_height: int = 3
    ) -> "Manifest":
        """Build and commit a manifest from the output of `compute_leaves`, overwriting any existing one at `out`.

        Trees are sorted bytewise by group, nulls first. Within a tree, rows are sorted by id, nulls first, then by
        leaf digest. Duplicate rows each get their own leaf. The root of a single-leaf tree is the leaf itself.
        Empty input produces a manifest with no rows and no root. `block_height` does not affect any digest.
        """
        if block_height < 1:
            raise ValueError("a block has at least one level")
        store = open_store(leaves.sparkSession, out, "manifest")
        leaf_digests = checkpoint_rows(
            leaves.select("doc_id", "tree", "leaf"), "leaves"
        )
        with store.commit() as commit:
            commit.replace(
                "leaves", _placed(leaf_digests, ["doc_id", "leaf"], block_height)
            )
            group_trees = _Forest.over(
                commit.written("leaves").withColumnRenamed("leaf", "digest"),
                block_height,
            )
            group_roots = group_trees.roots().selectExpr(
                "tree AS lower_tree", "'' AS tree", "digest"
            )
            subroots = checkpoint_rows(
                _placed(group_roots, ["lower_tree"], block_height), "subroots"
            )
            top_tree = _Forest.over(subroots, block_height)
            root_proof = top_tree.roots().selectExpr(
                "tree",
                "digest AS subroot",
                f"cast(array() AS {_PROOF_PATH_TYPE}) AS spine",
            )
            subroot_proofs = subroots.join(
                top_tree.paths(root_proof), ["tree", "place"]
            ).selectExpr("lower_tree AS tree", "digest AS subroot", "spine")
            commit.replace(
                "spines",
                group_trees.spines(subroot_proofs).select(
                    *_BLOCK_KEYS, "height", "digest", "subroot", "spine"
                ),
            )
        return cls(store)

    @property
    def root(self) -> str | None:
        """The Merkle root of the corpus, or None if the corpus is empty."""
        row = (
            self.store.read("spines")
            .limit(1)
            .selectExpr(root_from_proof_sql("digest", "spine"))
            .first()
        )
        return row and row[0]

    def proofs(self) -> DataFrame:
        """Return doc_id, leaf, the group's `subroot`, root, and the leaf-to-root inclusion `proof` for each row."""
        unchanged_leaves = self.store.read("leaves").selectExpr(
            "*", "string(NULL) AS new_leaf"
        )
        return self._walk(unchanged_leaves).drop("copies", "version_root")

    def versions(self, changes: DataFrame) -> DataFrame:
        """Return the `proofs`, each with the manifest version produced by changing only that row.

        `changes` maps a leaf to its replacement `new_leaf`; if there are several, the maximum is used. A version
        consists of `copies`, the new node digests from the leaf up, ending in `version_root`. A row with no change,
        or a no-op change, has no copies and keeps the manifest's root.
        """
        deduped_changes = (
            changes.where("new_leaf != leaf")
            .groupBy("leaf")
            .agg(*cols(new_leaf="max(new_leaf)"))
        )
        return self._walk(
            salted_lookup_join(
                self.store.read("leaves"), deduped_changes, ["leaf"], "place"
            )
        )

    def audit(self, leaves: DataFrame) -> DataFrame:
        """Compare the manifest with the output of `compute_leaves` for a copy of the corpus.

        Returns a `status` per doc_id: intact, changed, missing or added.
        """
        expected = self.store.read("leaves").selectExpr("doc_id", "leaf", "1 AS listed")
        combined = union_all(
            [expected, leaves.selectExpr("doc_id", "leaf", "1 AS found")]
        )
        counts = combined.groupBy("doc_id", "leaf").agg(
            *cols(listed="count(listed)", found="count(found)")
        )
        cases = {
            "bool_and(listed = found)": "'intact'",
            "sum(found) = 0": "'missing'",
            "sum(listed) = 0": "'added'",
        }
        return counts.groupBy("doc_id").agg(
            *cols(status=case_when(cases.items(), "'changed'"))
        )

    def _walk(self, leaves: DataFrame) -> DataFrame:
        sorted_rows_sql = (
            "sort_array(collect_list(struct(place, doc_id, leaf, new_leaf)))"
        )
        blocks = leaves.groupBy(_BLOCK_KEYS).agg(*cols(rows=sorted_rows_sql))
        blocks_with_proofs = blocks.join(
            self.store.read("spines"), _BLOCK_KEYS
        ).selectExpr(
            "height",
            "subroot",
            "spine",
            "array_join(rows.leaf, ' ') AS digests",
            "rows.doc_id",
            "rows.new_leaf",
        )
        proof_schema = f"doc_id bigint, leaf string, subroot string, root string, proof {_PROOF_PATH_TYPE}"
        return map_batches(
            blocks_with_proofs,
            _compute_block_versions,
            f"{proof_schema}, copies array<string>, version_root string",
            "digests",
        )


class Node(NamedTuple):
    """An immutable Merkle tree node, `height` levels above its leaves."""

    digest: str
    height: int = 0
    children: tuple["Node", ...] = ()

    @classmethod
    def over(cls, children: tuple["Node", ...]) -> "Node":
        return cls(
            _sha256("".join([child.digest for child in children])),
            children[0].height + 1,
            children,
        )

    @classmethod
    def of_block(cls, digests: Sequence[str], height: int) -> "Node":
        level = [cls(digest) for digest in digests]
        for _ in range(height):
            level = [cls.over(children) for children in batched(level, FAN_OUT)]
        (root,) = level
        return root

    def with_leaf(self, position: int, digest: str) -> list["Node"]:
        """Replace a leaf by path copying and return the new nodes from leaf to root. All other nodes are shared."""
        if not self.children:
            return [Node(digest)]
        child_index, offset = divmod(position, FAN_OUT ** (self.height - 1))
        copies = self.children[child_index].with_leaf(offset, digest)
        return [
            *copies,
            Node.over(
                (
                    *self.children[:child_index],
                    copies[-1],
                    *self.children[child_index + 1 :],
                )
            ),
        ]

    def paths(self, proof_path: Path) -> list[Path]:
        """Return each leaf's proof path: its sibling digests up to this node, then this node's `proof_path`."""
        if not self.children:
            return [proof_path]
        digests = [child.digest for child in self.children]
        steps = (
            ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for i in range(len(digests))
        )
        return [
            path
            for child, step in zip(self.children, steps)
            for path in child.paths([step, *proof_path])
        ]


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored as tiers of blocks, lowest first. `is_top` marks a block whose `digest` is a tree root."""

    tiers: Sequence[DataFrame]
    width: int

    @classmethod
    def over(cls, nodes: DataFrame, block_height: int) -> "_Forest":
        """Build trees bottom-up from rows with `tree`, `place` and `digest` columns."""
        tiers, width = [], FAN_OUT**block_height
        # In a multi-block tree, even a single node is hashed at every level. A top block stops once one node remains.
        top_height_sql = " + ".join(
            f"int(size(nodes) > {FAN_OUT**level})" for level in range(block_height)
        )
        max_position = nodes.selectExpr("coalesce(max(place), 0)").first()[0]
        while not tiers or (max_position := max_position // width):
            multi_block_trees = nodes.where(f"place = {width}").selectExpr(
                "tree", "0L AS block", "true AS has_second"
            )
            blocks = (
                nodes.groupBy("tree", *cols(block=f"place div {width}"))
                .agg(*cols(nodes="sort_array(collect_list(struct(place, digest)))"))
                .join(multi_block_trees, _BLOCK_KEYS, "left")
                .select(
                    *_BLOCK_KEYS,
                    *cols(
                        is_top="block = 0 AND has_second IS NULL",
                        height=f"IF(is_top, {top_height_sql}, {block_height})",
                        digests="array_join(nodes.digest, ' ')",
                    ),
                )
            )
            schema = "tree string, block bigint, is_top boolean, height int, digests string, digest string"
            tiers.append(
                checkpoint_rows(
                    map_batches(blocks, _compute_block_roots, schema, "digests"), "tier"
                )
            )
            nodes = (
                tiers[-1]
                .where("NOT is_top")
                .selectExpr("tree", "block AS place", "digest")
            )
        return cls(tiers, width)

    def roots(self) -> DataFrame:
        return union_all(
            [tier.where("is_top").select("tree", "digest") for tier in self.tiers]
        )

    def spines(self, root_proofs: DataFrame) -> DataFrame:
        """Return the lowest-tier blocks with their proof path and subroot, propagated down from each tree's root."""
        block_proofs = root_proofs.selectExpr("*", "0L AS block", "true AS is_top")
        if len(self.tiers) > 1:
            inherited_proofs = (
                _Forest(self.tiers[1:], self.width)
                .paths(root_proofs)
                .withColumnRenamed("place", "block")
            )
            block_proofs = block_proofs.unionByName(
                inherited_proofs.selectExpr("*", "false AS is_top")
            )
        return self.tiers[0].join(block_proofs, [*_BLOCK_KEYS, "is_top"])

    def paths(self, root_proofs: DataFrame) -> DataFrame:
        """Return the tree, position (`place`), proof path (`spine`) and subroot of every leaf."""
        blocks = self.spines(root_proofs).selectExpr(
            "*", f"block * {self.width} AS first_place"
        )
        return map_batches(
            blocks,
            _compute_block_paths,
            f"tree string, place bigint, subroot string, spine {_PROOF_PATH_TYPE}",
            "digests",
        )


def _placed(df: DataFrame, order_by: Sequence[str], block_height: int) -> DataFrame:
    """Add each row's zero-based position in its tree (`place`) and its `block`, numbering a few slices per task."""
    width = FAN_OUT**block_height
    n_slices = CUTS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(df)
    with settings(
        df.sparkSession,
        {SLICE_ROWS_SETTING: str(max(df.count() // n_slices, width // 4))},
    ):
        numbered = with_row_number(df, ["tree"], order_by, "count")
    return numbered.select(
        *df.columns, *cols(place="count - 1", block=f"place div {width}")
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _extend_to_root(digests: list[str], proof_path: Path) -> list[str]:
    """Extend `digests` in place from a block root up to the manifest root, using the block's proof path."""
    for left, right in proof_path:
        digests.append(_sha256(left + digests[-1] + right))
    return digests


def _parse_blocks(batch: pa.RecordBatch) -> Iterator[tuple[dict, Node, Path]]:
    for block in batch.to_pylist():
        proof_path = [(step["left"], step["right"]) for step in block.get("spine", ())]
        yield block, Node.of_block(
            block["digests"].split(), block["height"]
        ), proof_path


def _compute_block_roots(batch: pa.RecordBatch) -> Iterator[Columns]:
    yield dict(
        zip(batch.column_names, batch.columns),
        digest=[block_root.digest for _, block_root, _ in _parse_blocks(batch)],
    )


def _compute_block_paths(batch: pa.RecordBatch) -> Iterator[Columns]:
    rows = [
        (block["tree"], position, block["subroot"], path)
        for block, block_root, proof_path in _parse_blocks(batch)
        for position, path in enumerate(
            block_root.paths(proof_path), block["first_place"]
        )
    ]
    yield dict(zip(("tree", "place", "subroot", "spine"), zip(*rows)))


def _compute_block_versions(batch: pa.RecordBatch) -> Iterator[Columns]:
    for block, block_root, proof_path in _parse_blocks(batch):
        root, leaves = (
            _extend_to_root([block_root.digest], proof_path)[-1],
            block["digests"].split(),
        )
        versions = [
            (
                _extend_to_root(
                    [node.digest for node in block_root.with_leaf(position, new_leaf)],
                    proof_path,
                )
                if new_leaf
                else []
            )
            for position, new_leaf in enumerate(block["new_leaf"])
        ]
        yield {
            "doc_id": block["doc_id"],
            "leaf": leaves,
            "subroot": [block["subroot"]] * len(leaves),
            "root": [root] * len(leaves),
            "proof": block_root.paths(proof_path),
            "copies": versions,
            "version_root": [copies[-1] if copies else root for copies in versions],
        }
