from functools import partial

import numpy as np
import pytest

from lapwright.llm import embedding_dedup, graph_descent, graph_walks, queries
from lapwright.llm.embedding_dedup import find_embedding_duplicates, choose_index_layout
from lapwright.llm.neighbour_graph import NeighbourGraph
from lapwright.llm.quantizer import Quantizer
from lapwright.session import run_concurrently
from lapwright.sources.scratch import stage
from tests.llm.support import connected_components, table
from tests.support import track_shuffled_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vector_table(spark, vectors):
    return table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


def make_near_duplicate_vectors(rng, count):
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster, exact duplicates and a chain."""
    base = l2_normalize(rng.normal(size=(count, 64)))
    orthogonal = rng.normal(size=base.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = rng.uniform(0.945, 0.96, (count, 1))
    angles = np.arange(12)[:, None] * 0.3
    parts = [
        base * rng.uniform(0.5, 2, (count, 1)),
        cosines * base + np.sqrt(1 - cosines**2) * orthogonal,
        base[0] + rng.normal(0, 0.025, base.shape),
        np.repeat(base[1:3], 30, axis=0),
        np.cos(angles) * base[3] + np.sin(angles) * orthogonal[3],
    ]
    return rng.permutation(np.vstack(parts))


def compute_recall(results_df, vectors, count):
    query_recalls = []
    for query_id, rows in results_df.toPandas().sort_values("rank").groupby("query_id"):
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        assert (
            rows["rank"].tolist() == list(range(1, count + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        scores[query_id] = -np.inf
        query_recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:count], rows.vec_id).mean()
        )
    return np.mean(query_recalls), len(query_recalls)


def test_dedup_matches_brute_force_when_inverted_lists_span_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_VALUES", 64 * 100)
    vectors = make_near_duplicate_vectors(np.random.default_rng(0), 600)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component, vec_id == component)
        for vec_id, component in components.items()
    ]
    assert (
        sorted(
            map(
                tuple,
                find_embedding_duplicates(
                    make_vector_table(spark, vectors), sample_rows=800
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("dimensions", [64, 384])
def test_dedup_recall_with_two_level_index_and_batched_probes(
    spark, monkeypatch, record_property, dimensions
):
    monkeypatch.setattr(embedding_dedup, "_LEAST_WAVE_VALUES", 1)
    rng = np.random.default_rng(8)
    base, orthogonal = l2_normalize(rng.normal(size=(2, 1500, dimensions)))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    vectors = np.vstack([base, 0.9501 * base + np.sqrt(1 - 0.9501**2) * orthogonal])
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result_df = find_embedding_duplicates(
        stage(make_vector_table(spark, vectors)),
        sample_rows=800,
        list_rows=8,
        wave_copies=6,
    )
    actual = result_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    record_property("recall", actual.sum() / expected.sum())
    assert (actual <= expected).all() and actual.sum() >= 0.995 * expected.sum()


@pytest.mark.parametrize("count", [10**5, 10**7, 10**9, 6 * 10**10])
def test_inverted_list_size_is_bounded_as_table_grows(count):
    num_cells, lists_per_cell = choose_index_layout(count, 32_768, 4096)
    assert (
        count / (num_cells * lists_per_cell) <= 4096
        and max(num_cells, lists_per_cell) <= 4096
    )


def test_two_level_quantizer_produces_balanced_lists():
    vectors = l2_normalize(np.random.default_rng(9).normal(size=(20_000, 32)))
    list_sizes = np.bincount(Quantizer.fit(vectors[:2000], 20, 10).encode(vectors)[0])
    assert len(list_sizes) == 200 and list_sizes.max() < 2 * list_sizes.mean()


def test_asymmetric_distances_are_within_quantization_error():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(2000, 32)))
    quantizer = Quantizer.fit(vectors[:1500], 10)
    list_ids, codes, errors = quantizer.encode(vectors)
    estimates = np.sqrt(
        quantizer.asymmetric_distances(vectors[:50], 3, codes[list_ids == 3])
    )
    exact = np.linalg.norm(vectors[list_ids == 3, None] - vectors[:50], axis=2)
    assert codes.shape == (2000, 4) and errors.mean() < 0.6
    assert (np.abs(estimates - exact) <= errors[list_ids == 3, None] + 1e-4).all()


def test_invalid_vectors_have_no_duplicates(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (21, [1e-300]),
        (None, [1.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(
        table(spark, rows, EMBEDDING_SCHEMA).selectExpr("*", "1 AS node", "2 AS kept")
    )
    expected = [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
    ]
    expected += [(20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False)]
    assert list(map(tuple, result_df.orderBy("vec_id").collect())) == expected


def make_clustered_vectors(num_clusters):
    rng = np.random.default_rng(4)
    centroids = l2_normalize(rng.normal(size=(num_clusters, 64)))
    return l2_normalize(
        centroids[rng.integers(num_clusters, size=8192)]
        + rng.normal(0, 0.03, (8192, 64))
    )


def make_low_rank_vectors(count):
    """Generate 32-dimensional unit vectors of rank 8, mimicking the low intrinsic dimension of learned embeddings."""
    rng = np.random.default_rng(6)
    return l2_normalize(
        rng.normal(size=(count, 8)) @ np.linalg.qr(rng.normal(size=(32, 8)))[0].T
    )


# Each case is (vector factory, rows per shard, query id stride, minimum recall).
SEARCH_CASES = {
    "random directions": (
        lambda: l2_normalize(np.random.default_rng(2).normal(size=(8192, 64))),
        8192,
        20,
        0.93,
    ),
    "128 dimensions": (
        lambda: l2_normalize(np.random.default_rng(5).normal(size=(8192, 128))),
        8192,
        20,
        0.9,
    ),
    "384 dimensions": (
        lambda: l2_normalize(np.random.default_rng(5).normal(size=(8192, 384))),
        8192,
        20,
        0.9,
    ),
    "100 separated clusters": (lambda: make_clustered_vectors(100), 8192, 20, 0.97),
    "300 separated clusters": (lambda: make_clustered_vectors(300), 8192, 20, 0.97),
    "150 separated clusters": (lambda: make_clustered_vectors(150), 4096, 20, 0.97),
    "uneven lengths and copies": (
        lambda: make_near_duplicate_vectors(np.random.default_rng(3), 1500),
        2000,
        10,
        0.95,
    ),
}


@pytest.fixture(scope="module")
def recalls(spark):
    """Measure recall for all search cases, concurrently because each search runs many small Spark jobs."""

    def measure_recall(make_vectors, shard_rows, stride):
        vectors = make_vectors()
        df = stage(make_vector_table(spark, vectors))
        results_df = NeighbourGraph.build(df, shard_rows=shard_rows).search(
            df.where(f"vec_id % {stride} = 0"), 20
        )
        return *compute_recall(results_df, vectors, 20), len(vectors[::stride])

    return dict(
        zip(
            SEARCH_CASES,
            run_concurrently(
                spark,
                *(partial(measure_recall, *case[:3]) for case in SEARCH_CASES.values()),
            ),
        )
    )


@pytest.mark.parametrize("case", SEARCH_CASES)
def test_search_meets_recall_target_and_answers_every_query(
    recalls, case, record_property
):
    recall, num_answered, num_queries = recalls[case]
    record_property("recall", recall)
    assert recall >= SEARCH_CASES[case][3] and num_answered == num_queries, recall


def test_explored_node_count_grows_sublinearly_with_table_size(spark):
    def mean_explored_nodes(count):
        graph = NeighbourGraph.build(
            stage(make_vector_table(spark, make_low_rank_vectors(count))),
            shard_rows=1000,
        )
        walks_df = graph.walks(
            graph.vectors.usable.where("vec_id % 20 = 0"), 20, 32, 0.93
        )
        return walks_df.selectExpr("avg(size(explored))").first()[0]

    small, large = run_concurrently(
        spark, partial(mean_explored_nodes, 1000), partial(mean_explored_nodes, 8000)
    )
    assert large < 1.5 * small and large < 64, (small, large)


def test_nn_descent_step_does_not_shuffle_a_row_per_node_shard_pair(
    spark, tmp_path, monkeypatch
):
    df = stage(
        make_vector_table(spark, make_low_rank_vectors(2000)).toDF("place", "embedding")
    )
    nodes = graph_descent.ShardedNodes(df, 2000, 32, 200)
    degree = 10
    nearest_expr = f"transform(sequence(1, {degree}), step -> (place + 173 * step) % 2000) AS nearest"
    neighbours_df = df.selectExpr(
        "place", nearest_expr, f"array_repeat(double('-inf'), {degree}) AS scores"
    )
    graph_df = stage(graph_descent._with_circles(neighbours_df, degree))
    monkeypatch.setattr(graph_descent, "_with_circles", lambda merged_df, _: merged_df)
    with track_shuffled_rows(spark, tmp_path) as shuffled_rows:
        merged_df = graph_descent._run_descent_step(graph_df, nodes, 1.0, degree)
    assert max(shuffled_rows.values()) == 2000 == merged_df.where("changed > 0").count()


def test_stalled_searches_meet_recall_target_within_beam_width(spark):
    vectors = l2_normalize(np.random.default_rng(8).normal(size=(2000, 64)))
    graph = NeighbourGraph.build(
        stage(make_vector_table(spark, vectors)), degree=4, shard_rows=30, max_steps=1
    )
    walks = graph.walks(
        graph.vectors.usable.where("vec_id % 20 = 0"), 20, 32, 0.93
    ).collect()
    query_recalls = [
        np.isin(np.argsort(-vectors @ vectors[walk.node])[1:21], walk.nearest).mean()
        for walk in walks
    ]
    assert len(walks) == 100 and np.mean(query_recalls) >= 0.93
    assert (
        max(len(walk.nearest) for walk in walks) == 32
        and np.mean([len(walk.explored) for walk in walks]) < 160
    )


def test_hot_shards_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph_walks, "_TASK_VALUES", 2000)
    vectors = np.random.default_rng(7).uniform(size=(300, 8))
    vectors[:30] *= 10
    df = make_vector_table(spark, vectors)
    assert compute_recall(
        NeighbourGraph.build(df, shard_rows=50).search(df, 20, beam=32), vectors, 20
    ) == (1.0, 300)


def test_nearest_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    recall, num_queries = compute_recall(
        queries.nearest_neighbours(spark, data_dir),
        np.array([row.embedding for row in rows]),
        20,
    )
    assert recall >= 0.98 and num_queries == 100, recall


def test_search_skips_invalid_rows_and_breaks_ties_by_id(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (9, [1.0, 0.0]),
        (8, [1.0, 0.0]),
        (8, [1.0, 0.0]),
        (7, [1.0, 5.0]),
        (6, [-2.0]),
    ]
    rows = table(spark, [*rows, (None, [3.0, 0.0])], EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS rank"
    )
    actual = (
        NeighbourGraph.build(rows)
        .search(rows.where("vec_id IN (0, 2, 9)"), 20)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [(9, 1, 7, 1.0), (9, 2, 8, 1.0), (9, 3, 6, -2.0)]


def test_empty_table(spark):
    df = table(spark, [], EMBEDDING_SCHEMA)
    assert (
        find_embedding_duplicates(df).collect()
        == []
        == NeighbourGraph.build(df).search(df, 20).collect()
    )
