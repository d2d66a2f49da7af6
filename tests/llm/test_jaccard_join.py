from __future__ import annotations

import random
from collections import Counter

import pytest

from brokerloom.llm import jaccard_join, queries
from brokerloom.llm.corpus import read_table
from brokerloom.llm.jaccard_join import (
    LshBanding,
    SimilarityConfig,
    cluster_near_duplicates,
    keep_one_per_class,
)
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    inject_words,
)


def brute_force_jaccard_join(
    rows: list[tuple], gram_words: int = 5, threshold: float = 0.8
) -> Counter:
    token_lists = [tokenize_lowercase(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + gram_words])
            for i in range(max(bool(tokens), len(tokens) - gram_words + 1))
        }
        for tokens in token_lists
    ]
    adjacency = [[] for _ in rows]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if min(len(left), len(right)) >= 0.99 * threshold * max(
                len(left), len(right), 1
            ):
                if (overlap := len(left & right)) / (
                    len(left) + len(right) - overlap
                ) >= threshold:
                    adjacency[i].append(j)
                    adjacency[j].append(i)
    results = Counter()
    for start, row in enumerate(rows):
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        doc_ids = [rows[node][0] for node in component if rows[node][0] is not None]
        results[
            row[0], min(doc_ids, default=None), len(component), len(adjacency[start])
        ] += 1
    return results


def make_near_duplicate_rows() -> list[tuple]:
    """Build large exact and near-duplicate clusters, an edit chain, and pairs at and just below the threshold."""
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 80)
    base_text = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 100)]
    for step in range(25):
        edit_chain.append(inject_words(rng, edit_chain[-1], [f"step{step}"]))
    near_duplicates = [
        inject_words(rng, base_text, (f"w{n}x{k}" for k in range(rng.randint(1, 3))))
        for n in range(60)
    ]
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(14)) for letter in "pq"
    )
    boundary_texts = [
        at_threshold,
        at_threshold.rsplit(" ", 2)[0],
        below_threshold,
        below_threshold.rsplit(" ", 3)[0],
    ]
    texts = [
        *[duplicate_text] * 70,
        f"{duplicate_text} more",
        *near_duplicates,
        *near_duplicates[:5],
        *edit_chain,
        *boundary_texts,
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, start=20)]


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = SimilarityConfig().banding()
    assert banding == LshBanding(bands=31, rows=6)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > max(LshBanding(30, 6).recall(0.8), LshBanding(256 // 7, 7).recall(0.8))
    )
    with pytest.raises(ValueError, match="more hashes"):
        SimilarityConfig(threshold=0.01).banding()


def test_clusters_spanning_many_tiles_keep_all_edges(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(jaccard_join, "CHUNK_NODES", 7)
    rows = make_near_duplicate_rows()
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_jaccard_join(rows)


def test_custom_config_matches_brute_force(spark):
    rows = make_near_duplicate_rows()
    assert to_multiset(
        cluster_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(3, 0.9)
        )
    ) == brute_force_jaccard_join(rows, 3, 0.9)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_jaccard_join(rows)


def test_dense_cluster_skips_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_verify", None)
    rng = random.Random(3)
    original = generate_text(rng, 300)
    rows = [
        (doc_id, inject_words(rng, original, [f"edit{doc_id}"]))
        for doc_id in range(3000)
    ]
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows)),
        "class_id",
        "class_size",
        "n_links",
    ) == {(0, 3000, 2999): 3000}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_NODES", 15)
    rows = make_near_duplicate_rows()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = keep_one_per_class(docs)
    cluster_counts = Counter()
    for (_, class_id, class_size, _), n_rows in brute_force_jaccard_join(rows).items():
        cluster_counts[(class_id,)] += n_rows / class_size
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == {
        class_id: round(count) for class_id, count in cluster_counts.items()
    }
