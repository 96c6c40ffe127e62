from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import array, array_join, col, explode, lit, reverse, when

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tickloom.llm import midstates
from tickloom.llm.merkle import LEAF_FIELDS, TreeShape, build_manifest, verify_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row: dict) -> str:
    values = (row[name] for name in LEAF_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for index, proof in enumerate(proofs):
            parent, slot = divmod(index // arity**level, arity)
            proof.append(
                ("".join(groups[parent][:slot]), "".join(groups[parent][slot + 1 :]))
            )
        nodes, level = [digest(*group) for group in groups], level + 1
    return nodes[0], proofs


def reference_manifest(
    rows: list[dict], rows_to_verify: list[dict], arity: int
) -> list[tuple]:
    """Return (id, leaf, subroot, root, joined siblings, recomputed root, is valid) for each row."""
    langs = sorted(
        {row["lang"] for row in rows}, key=lambda x: (x is not None, str(x).encode())
    )
    entries = sorted(
        (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            reference_leaf_digest(row),
            reference_leaf_digest(candidate),
            index,
        )
        for index, (row, candidate) in enumerate(zip(rows, rows_to_verify))
    )
    groups = [
        [entry[2:] for entry in entries if rows[entry[-1]]["lang"] == x] for x in langs
    ]
    subtrees = [reference_tree([leaf for leaf, *_ in group], arity) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    results = []
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for (leaf, node_hash, index), proof in zip(group, proofs):
            for left, right in proof + subroot_proof:
                node_hash = digest(left, node_hash, right)
            siblings = "".join(left + right for left, right in proof + subroot_proof)
            row = (
                rows[index]["doc_id"],
                leaf,
                subroot,
                root,
                siblings,
                node_hash,
                node_hash == root,
            )
            results.append(row)
    return results


def found(manifest) -> Counter:
    return collect_row_counts(
        manifest.withColumn("siblings", array_join("siblings", "")).drop("slots")
    )


@pytest.mark.parametrize("shape", [TreeShape(2, 2), TreeShape(3, 2)])
def test_manifest_matches_reference_for_each_tree_shape(spark, shape):
    sizes = {"": 1, "Z": 2, "é": 4, "￿": 5, "\U0001f600": 9, "+": 16, "en": 55}
    rows = make_edge_case_rows() + [
        (n, f"no. {n}", lang, "web") for lang in sizes for n in range(sizes[lang])
    ]
    rows += [(9, "a crowd of one row", "de", "web")] * 40
    edited_text = when(col("doc_id") % 5 == 0, "edited").otherwise(col("text"))
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "digest", edited_text
    )
    input_rows = [row.asDict() for row in docs.collect()]
    expected = reference_manifest(
        input_rows, [row | {"text": row["digest"]} for row in input_rows], shape.arity
    )
    assert {row[-1] for row in expected} == {True, False}
    assert found(build_manifest(docs, {"text": "digest"}, shape=shape)) == Counter(
        expected
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    leaf = digest("1:7", "3:web", "2:en", "1:1", "2:é")
    manifest = build_manifest(documents(spark, [(7, "é")]))
    assert found(manifest) == Counter([(7, leaf, leaf, leaf, "", leaf, True)])
    assert build_manifest(documents(spark, [])).count() == 0


def test_verification_against_root_rejects_only_corrupted_rows(spark):
    docs = documents(
        spark,
        [(n, generate_text(n), "de" if n % 3 else None, "web") for n in range(12)],
    )
    proofs_df = docs.join(build_manifest(docs), "doc_id")
    corruptions = {
        "text": lit("edited"),
        "slots": lit(None),
        "siblings": reverse("siblings"),
    }
    for doc_id, (name, value) in enumerate(corruptions.items()):
        is_target = col("doc_id") == doc_id
        proofs_df = proofs_df.withColumn(
            name, when(is_target, value).otherwise(col(name))
        )
    result_df = verify_documents(proofs_df, proofs_df.first().root)
    assert collect_row_counts(result_df) == Counter(
        (n, n >= len(corruptions)) for n in range(12)
    )


def test_rejects_proof_with_out_of_range_slot(spark):
    docs = documents(spark, [(1, "left"), (2, "right")])
    left, right = (
        reference_leaf_digest(row.asDict()) for row in sorted(docs.collect())
    )
    sibling = when(col("doc_id") == 1, right).otherwise(left)
    slots = explode(lit([[-1], [0], [1], [2]]))
    proofs_df = docs.select("*", array(sibling).alias("siblings"), slots.alias("slots"))
    actual = collect_row_counts(verify_documents(proofs_df, digest(left, right)))
    assert actual == {(1, True): 1, (1, False): 3, (2, True): 1, (2, False): 3}


def test_fold_resumes_from_midstate_without_reading_left_siblings():
    nodes = [digest(str(n)).encode() for n in range(4)]
    root, levels = midstates.build_tree(nodes, arity=4, min_levels=0)
    (slot,) = midstates.build_proof_paths(levels, 4, ())[2]
    masked_slot = slot._replace(siblings=b"?" * 128 + nodes[3])
    assert [midstates.fold(nodes[2], (masked_slot,)) for _ in range(2)] == [
        root.decode()
    ] * 2
