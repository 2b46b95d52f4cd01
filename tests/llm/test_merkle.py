"""Test the manifest and inclusion proofs against in-memory Merkle trees built level by level."""

import hashlib
from itertools import groupby

import pytest

from boretrace.llm import merkle
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, write_tables


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof as (left, right) sibling hashes, bottom-up."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(
    rows: list[dict], fan_out: int = 2
) -> tuple[str, dict[str, tuple]]:
    """Return the root hash and the (subroot, proof) of each leaf hash's first occurrence."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row.get("lang"), row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            reference_leaf_hash(row),
        )

    groups = groupby(sorted(rows, key=sort_key), key=lambda row: row.get("lang"))
    leaves_by_lang = [
        [reference_leaf_hash(row) for row in group] for _, group in groups
    ]
    subtrees = [reference_merkle_tree(leaves, fan_out) for leaves in leaves_by_lang]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    proofs_by_leaf = {}
    for leaves, (subroot, proofs), subroot_proof in zip(
        leaves_by_lang, subtrees, subroot_proofs
    ):
        for leaf, proof in zip(leaves, proofs):
            proofs_by_leaf.setdefault(leaf, (subroot, proof + subroot_proof))
    return root, proofs_by_leaf


def table(spark, data_dir, rows):
    data_dir.mkdir()
    return spark.read.parquet(
        f"{write_tables(data_dir, documents=rows)}/documents.parquet"
    )


@pytest.mark.parametrize("fan_out, page_levels", [(2, 3), (3, 2)])
def test_proofs_match_reference_tree(spark, tmp_path, fan_out, page_levels):
    lang_counts = {
        None: 3,
        "": 1,
        "de": 8,
        "en": 37,
        "Z": 2,
        "é": 9,
        "\U0001f600": 1,
        "￿": 4,
    }
    lang_counts |= {"x": 1, "y": 1}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    rows = [
        (7 * i % 67 - 5, f"text {i}", lang, "web", i) for i, lang in enumerate(langs)
    ]
    rows += [
        (100 + i, text, "fr")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [rows[20]] * 20 + [(rows[21][0], "same id", "en"), (None, "no id", "en")]
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    expected_root, expected_proofs = reference_manifest(records, fan_out)

    tree_options = {"fan_out": fan_out, "page_levels": page_levels}
    merkle.write_manifest(
        table(spark, tmp_path / "given", rows), f"{tmp_path}/out", **tree_options
    )
    manifest = merkle.read_manifest(spark, f"{tmp_path}/out")
    assert manifest.root == expected_root

    # Both rows are deliberately invalid: one has modified text, the other is not in the manifest.
    tampered_rows = [(rows[30][0], "forged", *rows[30][2:]), (999, "unknown", "en")]
    documents_df = table(spark, tmp_path / "shown", rows + tampered_rows)
    actual = merkle.verify_documents(manifest, documents_df).collect()
    verified_rows = [row for row in actual if row.verified]
    assert {
        row.leaf: (row.subroot, list(map(tuple, row.proof))) for row in verified_rows
    } == expected_proofs
    assert sum(row.copies for row in verified_rows) == len(rows)
    assert {row.folded_root for row in verified_rows} == {expected_root}
    rejected = {row.doc_id: row.leaf for row in actual if not row.verified}
    assert rejected == {rows[30][0]: reference_leaf_hash(records[30]), 999: None}


def test_single_leaf_hash_equals_root(spark, tmp_path):
    documents_df = table(spark, tmp_path / "given", [(1, None)])
    manifest = merkle.write_manifest(documents_df, f"{tmp_path}/out")
    [row] = merkle.verify_documents(manifest, documents_df).collect()
    assert row.leaf == row.subroot == row.root == digest("1:1----")
    assert (row.proof, row.proof_sha256, row.verified) == ([], digest(), True)


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = merkle.write_manifest(
        table(spark, tmp_path / "given", []), f"{tmp_path}/out"
    )
    result_df = merkle.verify_documents(
        manifest, table(spark, tmp_path / "shown", [(1, "a")])
    )
    assert manifest.root is None
    assert result_df.select("doc_id", "proof", "verified").collect() == [
        (1, None, False)
    ]
