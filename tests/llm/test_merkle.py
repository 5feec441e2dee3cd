import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapwright.llm import queries
from lapwright.llm.merkle import (
    Manifest,
    TreeShape,
    get_copied_nodes,
    compute_root_from_proof,
)
from tests.llm.support import generate_prose, table

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_proof(level, index, fan_in):
    """Build the full Merkle tree over ``level`` and return its root and the sibling hashes proving leaf ``index``."""
    siblings = []
    while len(level) > 1:
        chunks = [
            level[start : start + fan_in] for start in range(0, len(level), fan_in)
        ]
        index, offset = divmod(index, fan_in)
        siblings += chunks[index][:offset] + chunks[index][offset + 1 :]
        level = [digest(*chunk) for chunk in chunks]
    return level[0], siblings


def reference_verification(rows, transform, fan_in=3):
    """Yield expected verification results by rebuilding the tree with ``transform`` applied to one row at a time."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    leaves = [[hash_leaf(row) for row in group] for group in groups]
    subroots = [compute_root_and_proof(level, 0, fan_in)[0] for level in leaves]
    for tree_index, (group, level) in enumerate(zip(groups, leaves)):
        root, upper_siblings = compute_root_and_proof(subroots, tree_index, fan_in)
        for index, row in enumerate(group):
            proof = digest(
                *compute_root_and_proof(level, index, fan_in)[1], *upper_siblings
            )
            new_subroot = compute_root_and_proof(
                [*level[:index], hash_leaf(transform(row)), *level[index + 1 :]],
                0,
                fan_in,
            )[0]
            new_root = compute_root_and_proof(
                [*subroots[:tree_index], new_subroot, *subroots[tree_index + 1 :]],
                0,
                fan_in,
            )[0]
            yield row[0], level[index], subroots[
                tree_index
            ], root, proof, new_root, new_root == root


def make_rows(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    random.Random(0).shuffle(sources)
    return [
        (7 * n - 50, source, "en", n, f"text {n}" + "!" * (n % 2))
        for n, source in enumerate(sources)
    ]


def strip_exclamation_marks(row):
    return (*row[:4], row[4] and row[4].replace("!", ""))


def revise_documents(docs_df):
    return docs_df.withColumn("text", F.replace("text", F.lit("!"), F.lit("")))


@pytest.mark.parametrize(("fan_in", "block_height"), [(3, 1), (3, 2), (2, 3)])
def test_versions_share_unchanged_nodes_across_blocks_and_tiers(
    spark, fan_in, block_height
):
    source_sizes = {
        None: 2,
        "": 1,
        "hot": 82,
        "é": 9,
        "￿": 10,
        "😀": 27,
        "Z": 28,
        **{f"s{n}": n for n in (1, 3, 4)},
    }
    rows = make_rows(source_sizes)
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    manifest = Manifest.build(
        docs_df, TreeShape(fan_in=fan_in, block_height=block_height)
    )
    versions_df = manifest.versions(revise_documents(docs_df))
    expected = {
        row[0]: row
        for row in reference_verification(rows, strip_exclamation_marks, fan_in)
    }
    manifest_nodes = dict(manifest.nodes.select("digest", "children").collect())
    copied_nodes = get_copied_nodes(versions_df).collect()

    def collect_leaves(node, nodes):
        return (
            [leaf for child in nodes[node] for leaf in collect_leaves(child, nodes)]
            if node in nodes
            else [node]
        )

    leaves = collect_leaves(manifest.root, manifest_nodes)
    assert leaves == [row[1] for row in expected.values()]
    for version in versions_df.collect():
        proof = digest(
            *(sibling for step in version.proof for sibling in step.siblings)
        )
        root = version.copies[-1] if version.copies else version.root
        assert (
            *version[:3],
            version.root,
            proof,
            root,
            version.copies is None,
        ) == expected.pop(version.doc_id)
        new_nodes = {
            node.digest: node.children
            for node in copied_nodes
            if node.doc_id == version.doc_id
        }
        assert (
            len(new_nodes) == (len(version.proof) if version.copies else 0)
            and not new_nodes.keys() & manifest_nodes.keys()
        )
        new_leaf = version.copies[0] if version.copies else version.leaf
        assert collect_leaves(root, manifest_nodes | new_nodes) == [
            new_leaf if leaf == version.leaf else leaf for leaf in leaves
        ]
    assert not expected


def test_verifies_edge_case_rows_with_tiny_tasks_and_broadcast_disabled(
    spark, settings, tiny_tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    long_text = generate_prose(1, 200_000) + "!"
    rows = [
        (None,) * 5,
        (None, "a", None, None, "-"),
        (1, None, "", -1, ""),
        (2, "a", "é", 0, long_text),
    ]
    rows += [(3, "a", "en", 5, "same!")] * 40 + [
        (4, "a", "en", 3, "one"),
        (4, "a", "en", 3, "two"),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS digest", "'x' AS tree", "2 AS row", "3 AS root"
    )
    actual = queries.verify_against_manifest(
        docs_df, revise_documents(docs_df)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_verification(rows, strip_exclamation_marks)
    )


def test_saved_manifest_verifies_original_rows_and_rejects_forged_rows(spark, tmp_path):
    rows = make_rows({"a": 11, "b": 1})
    Manifest.build(table(spark, rows, DOCUMENT_SCHEMA), TreeShape(block_height=2)).save(
        str(tmp_path / "manifest")
    )
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    root_cols = [
        compute_root_from_proof(leaf, F.col("proof"))
        for leaf in (F.col("leaf"), F.sha2("leaf", 256))
    ]
    valid_roots, forged_roots = zip(*manifest.proofs().select(*root_cols).collect())
    assert (
        valid_roots
        == (next(reference_verification(rows, strip_exclamation_marks))[3],) * 12
        and manifest.root not in forged_roots
    )
    assert dict(manifest.trees.select("source", "size").collect()) == {"a": 11, "b": 1}


@pytest.mark.parametrize(
    "rows", [[], [(5, "a", "en", 2, "x!")]], ids=["no row", "one row"]
)
def test_empty_and_single_row_tables(spark, rows):
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    actual = queries.verify_against_manifest(
        docs_df, revise_documents(docs_df)
    ).collect()
    assert list(map(tuple, actual)) == list(
        reference_verification(rows, strip_exclamation_marks)
    )
