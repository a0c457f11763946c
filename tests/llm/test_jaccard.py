from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billwright.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from billwright.llm.jobs import join_by_jaccard
from billwright.llm.links import in_tiles
from billwright.llm.skip_index import SkipIndex, find_similar_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    make_random_words,
    read_table_rows,
    split_on_whitespace,
)
from tests.support import to_multiset


def brute_force_jaccard_clusters(texts, threshold_percent=75, shingle_size=5):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_on_whitespace(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(left_id, right_id):
        overlap = len(shingles[left_id] & shingles[right_id])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    return {
        n: (len(shingles[n]), *component)
        for n, component in brute_force_components(texts, is_similar).items()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 23), max_size=20), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 10), Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_skip_index_matches_brute_force(excluded_sets, threshold):
    sets = [set(range(24)) - excluded for excluded in excluded_sets]
    arrays = [np.array(sorted(elements)) for elements in sets]
    matches = dict(
        find_similar_sets(SkipIndex(arrays[::2], 24), enumerate(arrays), threshold)
    )
    assert [matches[row].tolist() for row in range(len(sets))] == [
        [
            n
            for n, candidate in enumerate(sets[::2])
            if len(query & candidate) >= threshold * len(query | candidate)
        ]
        for query in sets
    ]


def test_similar_sets_share_a_single_index_lookup(monkeypatch):
    arrays = [np.delete(np.arange(100), n) for n in range(50)]
    index, lookups = SkipIndex(arrays, 100), []
    original_candidates = index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda *args: lookups.append(args) or original_candidates(*args),
    )
    matches = dict(find_similar_sets(index, enumerate(arrays), Fraction(3, 4)))
    assert len(lookups) == 1 and all(len(ids) == 50 for ids in matches.values())


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = make_random_words(0, 24)
    texts = {4: words[:13], 3: words[:16], 2: words[:20], 1: words[:10], 0: words[:4]}
    clusters_df = cluster_by_jaccard(
        make_documents_df(
            spark, [(n, " ".join(doc_words)) for n, doc_words in texts.items()]
        )
    )
    assert index_by_id(clusters_df) == {
        4: (9, 2, 1),
        3: (12, 2, 2),
        2: (16, 2, 1),
        1: (6, 1, 0),
        0: (1, 0, 0),
    }


def test_skewed_clusters_and_edge_case_texts_with_small_tiles(spark, as_at_scale):
    base = make_random_words("base", 120)
    common = make_random_words("common", 60)
    edit_chain = [make_random_words("chain", 100)]
    for step in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = (
        [base] * 150
        + [apply_random_edits(base, n, n % 6) for n in range(150)]
        + edit_chain
    )
    texts += [common + make_random_words(n, n % 30) for n in range(80)]
    texts += [
        make_random_words("long", 200_000),
        apply_random_edits(make_random_words("long", 200_000), 0, 50),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    texts = {n * 37 % 499 - 200: text for n, text in enumerate(texts)}
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts.items()), tile_shingles=6000
    )
    assert index_by_id(clusters_df) == brute_force_jaccard_clusters(texts)


def test_custom_threshold_with_high_shingle_overlap(spark, as_at_scale):
    texts = {
        n: " ".join(make_random_words(n, n % 25, vocabulary=5)) for n in range(300)
    }
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts.items()), 0.6, words=2, tile_shingles=5000
    )
    assert index_by_id(clusters_df) == brute_force_jaccard_clusters(texts, 60, 2)


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "z"),
        (2, "A  b"),
        (1, "a b"),
        (5, "a b"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "y")], clashing=True)
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("*", "map('has', 'no order') AS tags")
    )
    assert to_multiset(deduplicated_df.drop("tags")) == to_multiset(
        make_documents_df(spark, rows[:4], clashing=True)
    )


def test_empty_input_and_invalid_threshold(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cluster_by_jaccard(make_documents_df(spark, []), threshold=0)


def test_sample_corpus_matches_brute_force(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    assert index_by_id(
        join_by_jaccard(spark, medium_tables)
    ) == brute_force_jaccard_clusters(texts)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, as_at_scale, monkeypatch
):
    in_tiles_spy = Mock(wraps=in_tiles)
    monkeypatch.setattr("billwright.llm.jaccard.in_tiles", in_tiles_spy)
    base = make_random_words("base", 200)
    texts = {n: " ".join([*base, f"page{n}"]) for n in range(600)}
    texts |= {600 + n: " ".join(apply_random_edits(base, n, 5)) for n in range(4)}

    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts.items()), tile_shingles=3000
    )

    assert index_by_id(clusters_df) == brute_force_jaccard_clusters(texts)
    # An all-pairs comparison would replicate each document to 60 tiles.
    assert in_tiles_spy.call_args.args[0].selectExpr("sum(size(tiles))").first()[
        0
    ] < 3 * len(texts)


def test_documents_sharing_boilerplate_avoid_pairwise_comparison(spark, monkeypatch):
    in_tiles_spy = Mock(wraps=in_tiles)
    monkeypatch.setattr("billwright.llm.jaccard.in_tiles", in_tiles_spy)
    passage = make_random_words("common", 84)
    texts = {
        n: " ".join(passage + make_random_words(n, 20 * bool(n))) for n in range(500)
    }

    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts.items()), tile_shingles=3000
    )

    assert index_by_id(clusters_df) == {
        n: (100, 0, 1) if n else (80, 0, 499) for n in texts
    }
    assert in_tiles_spy.call_args.args[0].selectExpr("sum(size(tiles))").first()[
        0
    ] < 1.1 * len(texts)
