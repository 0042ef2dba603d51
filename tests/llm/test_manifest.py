"""Test that block-wise construction and path copying give the same digests as an in-memory Merkle tree."""

import hashlib
from itertools import batched

import pytest

from chartloom import TableStore
from chartloom.llm import jobs
from chartloom.llm.manifest import (
    FIELDS,
    Manifest,
    Node,
    root_from_proof_sql,
    compute_leaves,
)
from tests.support.plain_json import group_by
from tests.support.tables import assert_same_rows, create_dataframe, read_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, tree int, place int"


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_levels(digests):
    levels = [list(digests)]
    while len(levels[-1]) > 1:
        levels.append([sha256(*children) for children in batched(levels[-1], 8)])
    return levels


def reference_merkle_path(levels, index):
    for level in levels[:-1]:
        group_start = index - index % 8
        yield "".join(level[group_start:index]), "".join(
            level[index + 1 : group_start + 8]
        )
        index //= 8


def reference_versions(rows, edits):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    )
    groups = group_by(
        sorted_rows, lambda row: (row[2] is not None, (row[2] or "").encode())
    )
    trees = {
        lang: reference_merkle_levels(map(plain_leaf, groups[lang]))
        for lang in sorted(groups)
    }
    upper_levels = reference_merkle_levels(levels[-1][0] for levels in trees.values())
    for tree_index, (lang, levels) in enumerate(trees.items()):
        for leaf_index, row in enumerate(groups[lang]):
            proof = [
                *reference_merkle_path(levels, leaf_index),
                *reference_merkle_path(upper_levels, tree_index),
            ]
            digest = new_leaf = plain_leaf(edits.get(row, row))
            for left, right in proof:
                digest = sha256(left, digest, right)
            yield {
                "doc_id": row[0],
                "leaf": levels[0][leaf_index],
                "subroot": levels[-1][0],
                "root": upper_levels[-1][0],
                "proof_sha256": sha256(*map("".join, proof)),
                "version_root": digest,
                "n_copied_nodes": (1 + len(proof))
                * (new_leaf != levels[0][leaf_index]),
            }


def make_corpus(**docs_per_lang):
    langs = [lang for lang, n_docs in docs_per_lang.items() for _ in range(n_docs)]
    return [
        (7 * n % len(langs) * 1000 + n, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]


def changes(spark, edits):
    return create_dataframe(
        spark,
        "leaf string, new_leaf string",
        [tuple(map(plain_leaf, edit)) for edit in edits.items()],
    )


def assert_versions(spark, rows, edits):
    versions_df = Manifest.build(
        compute_leaves(create_dataframe(spark, SCHEMA, rows))
    ).versions(changes(spark, edits))
    siblings_sql = "array_join(transform(proof, step -> step.left || step.right), '')"
    select_exprs = [
        "* EXCEPT (proof, copies)",
        f"sha2({siblings_sql}, 256) AS proof_sha256",
        "size(copies) AS n_copied_nodes",
    ]
    assert_same_rows(
        versions_df.selectExpr(*select_exprs), reference_versions(rows, edits)
    )


def test_generated_corpus_matches_its_manifest(spark, medium_dir, out):
    rows = [
        tuple(doc[name] for name in FIELDS)
        for doc in read_rows(medium_dir, "documents")
    ]
    roots_df = jobs.corpus_manifest(spark, medium_dir, out).selectExpr(
        "doc_id", root_from_proof_sql("leaf", "proof")
    )
    assert dict(roots_df.collect()) == {
        row["doc_id"]: row["root"] for row in reference_versions(rows, {})
    }
    assert dict(jobs.manifest_audit(spark, medium_dir, out).collect()) == {
        row[0]: "intact" for row in rows
    }


def test_handles_edge_case_rows(splitting_spark):
    texts = [None, "", "-", "ÄB İ", "lower", "Long " * 1_000_000]
    rows = [
        (n, None, lang, None, texts[n % 6])
        for n, lang in enumerate([None, "", "é", "Z", "😀", "\uffff", "-"] * 6)
    ]
    rows += [
        (None, "a", "en", -1, "No Id"),
        (None,) * 5,
        (-3, "", "en", 0, "One"),
        (-3, "", "en", 0, "Other"),
    ]
    rows += [(9, "web", "en", 4, "Same")] * 70
    assert_versions(
        splitting_spark,
        rows,
        {row: (*row[:4], row[4] and row[4].lower()) for row in rows},
    )


@pytest.mark.parametrize("rows", [[], make_corpus(en=1)], ids=["no row", "one row"])
def test_handles_empty_and_single_row_corpora(spark, rows):
    assert_versions(spark, rows, {row: (*row[:4], None) for row in rows})


@pytest.fixture(scope="module")
def built(splitting_spark, tmp_path_factory):
    """Return rows with tree sizes at and just past block and tier boundaries, and their reloaded manifest."""
    rows = make_corpus(a=1, b=2, c=7, d=8, e=9, f=64, g=65, h=73, i=513)
    output_dir = str(tmp_path_factory.mktemp("manifest"))
    Manifest.build(
        compute_leaves(create_dataframe(splitting_spark, SCHEMA, rows)),
        output_dir,
        block_height=1,
    )
    return rows, Manifest(TableStore(splitting_spark, output_dir))


def test_proofs_verify_against_root_across_tiers(built):
    rows, manifest = built
    expected = [
        {name: row[name] for name in ("doc_id", "leaf", "subroot", "root")}
        for row in reference_versions(rows, {})
    ]
    assert manifest.root == expected[0]["root"]
    assert_same_rows(
        manifest.proofs()
        .where(f"{root_from_proof_sql('leaf', 'proof')} = root")
        .drop("proof"),
        expected,
    )


def test_version_root_matches_full_rebuild_with_single_edit(spark, built):
    rows, manifest = built
    edits = {row: (*row[:4], "edited") for row in [*rows[:30], *rows[::37], rows[-1]]}
    edited_corpora = {
        old[0]: [new if row == old else row for row in rows]
        for old, new in edits.items()
    }
    roots_df = (
        manifest.versions(changes(spark, edits))
        .where("size(copies) > 0")
        .select("doc_id", "version_root")
    )
    assert dict(roots_df.collect()) == {
        doc_id: next(reference_versions(corpus, {}))["root"]
        for doc_id, corpus in edited_corpora.items()
    }


def test_audit_reports_missing_changed_and_added_documents(spark, built):
    rows, manifest = built
    missing, edited, duplicated, *unchanged = rows
    modified_rows = [
        (*edited[:4], "edited"),
        duplicated,
        duplicated,
        (-1, "web", "a", 3, "New"),
        *unchanged,
    ]
    diff_df = manifest.audit(
        compute_leaves(create_dataframe(spark, SCHEMA, modified_rows))
    ).where("status != 'intact'")
    assert dict(diff_df.collect()) == {
        missing[0]: "missing",
        edited[0]: "changed",
        duplicated[0]: "changed",
        -1: "added",
    }


def test_leaf_update_copies_only_the_path_to_root():
    def collect_node_ids(node):
        return {id(node)}.union(*map(collect_node_ids, node.children))

    digests = [sha256(str(n)) for n in range(300)]
    original = Node.of_block(digests, 3)
    copied_nodes = original.with_leaf(123, sha256("new"))
    assert (
        collect_node_ids(copied_nodes[-1]) - collect_node_ids(original)
        == set(map(id, copied_nodes))
        and len(copied_nodes) == 4
    )
    assert copied_nodes[-1] == Node.of_block(
        [*digests[:123], sha256("new"), *digests[124:]], 3
    )
    assert original == Node.of_block(digests, 3)
