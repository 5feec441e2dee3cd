import random
import threading
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapwright.llm import meetings, minhash, queries
from lapwright.llm.arrays import flatten_bytes
from lapwright.llm.components import find_connected_components
from lapwright.llm.minhash import (
    MinHash,
    count_differing_minima,
    drop_near_duplicates,
    find_near_duplicates,
)
from lapwright.llm.words import hash_words, build_shingle_sets
from lapwright.session import run_concurrently
from tests.llm.support import (
    make_documents,
    mutate_text,
    generate_prose,
    shingles,
    connected_components,
    table,
)


def brute_force_dedup(texts):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
    ]
    components = connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    ]


def hash_shingle_sets(texts):
    return build_shingle_sets(
        hash_words(*flatten_bytes(pa.array(texts, pa.string()))), 5
    )


def test_dedup_matches_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_ROWS", 16)
    base = generate_prose(1, 200)
    template = generate_prose(2, 150)
    long_text = generate_prose(3, 120_000)
    numbered_words = [f"n{number}" for number in range(400)]
    texts = [
        *[
            None,
            "",
            " \t\n",
            None,
            "One two",
            "one\x0bTWO ",
            "one two three",
            "É",
            "é",
            "a b",
            "a b",
        ],
        *[
            base,
            base.replace(" ", "\n"),
            *(mutate_text(base, seed, 1) for seed in range(30)),
        ],
        *[mutate_text(template, seed, 3 + seed % 2) for seed in range(120)],
        *[
            " ".join(numbered_words[start : start + 74])
            for start in [*range(0, 200, 10), 201]
        ],
        *[
            "a b c d e f g h",
            "a b c d e f g",
            "a b c d e f",
            long_text,
            mutate_text(long_text, 1, 500),
        ],
    ]
    random.Random(0).shuffle(texts)
    assert sorted(
        map(tuple, find_near_duplicates(make_documents(spark, texts)).collect())
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("pages", [200, 400])
def test_templated_pages_are_pruned_before_exact_comparison(monkeypatch, pages):
    hasher = MinHash()
    template = generate_prose(5, 400)
    compared = []
    original_compare = minhash._similar_sets
    texts = [
        f"{template} {' '.join(f'p{page}w{word}' for word in range(100))}"
        for page in range(pages)
    ]
    texts.append(mutate_text(texts[7], 0, 2))
    batch = pa.record_batch({"node": range(pages + 1), "text": texts})
    shingle_sets = pa.Table.from_batches(minhash._compute_shingle_sets(hasher, [batch]))
    tile = shingle_sets.append_column("component", shingle_sets["node"])
    monkeypatch.setattr(
        minhash,
        "_similar_sets",
        lambda *args: compared.extend(args[-1]) or original_compare(*args),
    )
    assert minhash._find_tile_edges(hasher, True, tile, tile).to_pylist() == [
        {"one": pages, "other": 7}
    ]
    assert (
        minhash._find_candidate_pairs(hasher, tile, tile).mean() > 0.5
        and len(compared) == 1
    )


def make_templated_page(template, page_id, num_unique_words):
    return f"{template} {' '.join(f'p{page_id}w{word}' for word in range(num_unique_words))}"


def test_candidate_pairs_grow_at_most_linearly_with_templated_pages(
    spark, monkeypatch, record_property
):
    template = generate_prose(5, 400)
    counter = threading.local()
    original_compare = minhash.compare_in_tiles

    def compare_and_count(df, *args):
        pair_counts_df = df.groupBy("group").agg(
            (F.count_if("visits") * F.count_if("hosts")).alias("pairs")
        )
        counter.pairs += pair_counts_df.select(F.sum("pairs")).first()[0] or 0
        return original_compare(df, *args)

    def count_candidate_pairs(num_pages):
        texts = [make_templated_page(template, page, 100) for page in range(num_pages)]
        texts += [mutate_text(texts[page], page, 2) for page in range(0, num_pages, 10)]
        texts.append(" ".join(template.split()[:350]))
        counter.pairs = 0
        actual = dict(
            find_near_duplicates(make_documents(spark, texts))
            .select("doc_id", "component_id")
            .collect()
        )
        assert actual == dict(
            enumerate([*range(num_pages), *range(0, num_pages, 10), len(texts) - 1])
        )
        return counter.pairs

    monkeypatch.setattr(minhash, "compare_in_tiles", compare_and_count)
    small, large = run_concurrently(
        spark, partial(count_candidate_pairs, 500), partial(count_candidate_pairs, 1000)
    )
    record_property("pairs", (small, large))
    assert large <= 2.2 * small and large < 50 * 1000, (small, large)


def test_overlap_bound_pruning_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(meetings, "_FEW_STRAYS", 6)
    monkeypatch.setattr(minhash, "_LEADERS_TRIED", 0)
    rng, texts = random.Random(1), []
    for template_id in range(40):
        template, min_unique_words = generate_prose(
            100 + template_id, 100
        ), rng.randrange(30)
        pages = [
            make_templated_page(
                template, f"{template_id}x{page}", rng.randint(min_unique_words, 45)
            )
            for page in range(template_id)
        ]
        texts += [
            *pages,
            *(mutate_text(page, template_id, rng.randint(1, 5)) for page in pages[::5]),
        ]
        texts += [page.split(" ", rng.randint(15, 40))[-1] for page in pages[1::7]]
    assert sorted(
        map(tuple, find_near_duplicates(make_documents(spark, texts)).collect())
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("majority", [(True, 80), (False, 90)])
def test_join_roles_cover_required_pairs_and_probe_from_smaller_side(spark, majority):
    node_specs = [
        (unmatched, max_overlap)
        for unmatched in (False, True)
        for max_overlap in (None, 80, 90)
    ] * 2 + [majority] * 20
    members = [
        (0, node, 100, unmatched) for node, (unmatched, _) in enumerate(node_specs)
    ]
    bounds = [
        (node, 100, max_overlap)
        for node, (_, max_overlap) in enumerate(node_specs)
        if max_overlap
    ]
    roles = meetings.assign_join_roles(
        table(spark, members, "group long, node long, size long, stray boolean"),
        table(spark, bounds, "node long, size long, shareable long"),
        MinHash().similar,
    ).collect()
    probe_nodes = {role.node for role in roles if role.visits}
    assert (
        sorted(role.node for role in roles if role.hosts)
        == list(range(len(node_specs)))
        and len(probe_nodes) <= 8
    )
    for i, j in combinations(range(len(node_specs)), 2):
        unmatched_flags, max_overlaps = zip(node_specs[i], node_specs[j])
        assert (
            probe_nodes & {i, j} or not any(unmatched_flags) or max_overlaps == (80, 80)
        )


def test_blank_texts_with_repeated_ids_do_not_merge_components(spark):
    template = generate_prose(6, 400)
    rows = [
        (page, text)
        for page in range(4)
        for text in (make_templated_page(template, page, 80), "")
    ]
    actual = find_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    ).collect()
    assert len(actual) == 8 and all(row.kept for row in actual)


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert sorted(
        map(tuple, queries.minhash_dedup(spark, data_dir).collect())
    ) == brute_force_dedup(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\0 \n\x1c") | st.text("ab", min_size=7),
        min_size=1,
        max_size=6,
    )
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts):
    hashes, offsets = hash_shingle_sets(texts)
    hashed_sets = [set(chunk) for chunk in np.split(hashes, offsets[1:-1])]
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert len(hashed_sets[i] & hashed_sets[j]) == len(
            shingles(texts[i]) & shingles(texts[j])
        )


def test_word_hash_avoids_collision_between_length_and_bytes():
    # Synthetic test data: these two words collide if the hash adds length and bytes before mixing them.
    assert len(set(hash_shingle_sets(["a0!0aa9", "mc\u05bawbxb"])[0])) == 2


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_random_collisions(spark, bits):
    hasher = MinHash(bits=bits)
    pairs = [
        (generate_prose(seed, 200), mutate_text(generate_prose(seed, 200), seed, seed))
        for seed in range(100)
    ]
    signatures = hasher.signatures(
        hasher.minima(*hash_shingle_sets([text for pair in pairs for text in pair]))
    )
    assert signatures[0].nbytes == hasher.hashes * bits // 8
    signatures_df = table(
        spark,
        signatures.reshape(len(pairs), 2, -1).tolist(),
        "one array<long>, other array<long>",
    )
    estimates = signatures_df.select(
        hasher.estimate(count_differing_minima(F.col("one"), F.col("other"), hasher))
    ).collect()
    exact = [
        len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))
        for left, right in pairs
    ]
    errors = np.ravel(estimates) - exact
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.08


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_prose(4, 50)
    rows = [
        (2, text, "a", 1),
        (2, text, "a", 1),
        (5, text, "b", 1),
        (None, text, "c", 1),
        (None, None, "d", None),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, kept string, row long")
    )
    assert [tuple(row) for row in deduplicated_df.orderBy("kept").collect()] == [
        rows[0],
        rows[3],
        rows[4],
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_when_graph_exceeds_task_size(spark, tiny_tasks):
    rng = random.Random(2)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, node) for node in range(101, 160)]
        + [(-5, 300)] * 3
    )
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(40)]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            find_connected_components(
                table(spark, edges, "one long, other long")
            ).collect()
        )
        == expected
    )
