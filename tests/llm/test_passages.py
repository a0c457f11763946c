from collections import Counter

import pytest

from billwright.llm import passages
from billwright.llm.jobs import remove_passages
from billwright.llm.passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    apply_random_edits,
    make_random_words,
    sha256,
    read_table_rows,
    split_on_whitespace,
)


def expected_removed_positions(texts, window):
    """Map each document ID to the word positions covered by n-grams seen in earlier documents."""
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if ngram in seen
        ]
        removed[doc_id] = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        seen.update(ngrams)
    return removed


def get_retained_words(text, removed_positions):
    return [
        word
        for position, word in enumerate(split_on_whitespace(text))
        if position not in removed_positions
    ]


def assert_matches_brute_force(spark, texts, window, **options):
    actual = index_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts.items()), window, **options
        )
    )
    assert actual.keys() == texts.keys()
    for doc_id, removed in expected_removed_positions(texts, window).items():
        text, n_words, n_removed, spans = actual[doc_id]
        assert [position for span in spans for position in range(*span)] == sorted(
            removed
        )
        assert split_on_whitespace(text) == get_retained_words(texts[doc_id], removed)
        assert (n_words, n_removed) == (
            len(split_on_whitespace(texts[doc_id])),
            len(removed),
        )


def test_removed_passages_match_hand_computed_values(spark):
    rows = [
        (5, " x\ta b\nc  y A b c a b c"),
        (2, "a b c d a b c"),
        (9, "x a b z"),
        (9, "x a b z"),
        (None, "a b c"),
        (3, None),
    ]
    assert index_by_id(
        remove_repeated_passages(
            make_documents_df(spark, rows, clashing=True), window=3
        )
    ) == {
        2: ("a b c d a b c", 7, 0, []),
        3: ("", 0, 0, []),
        5: (" x\ty A b c ", 11, 6, [(1, 4), (8, 11)]),
        9: ("z", 4, 3, [(0, 3)]),
    }


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (7, 3), (12, 2)])
def test_overlapping_repeats_with_small_shards(spark, as_at_scale, window, vocabulary):
    texts = {
        n * 37 % 101 - 50: " ".join(make_random_words(n, n % 70, vocabulary))
        for n in range(100)
    }
    assert_matches_brute_force(spark, texts, window, shard_words=300)


def test_duplicates_shared_passages_and_edge_case_texts(spark, as_at_scale):
    base = make_random_words("base", 300)
    common = make_random_words("common", 50)
    short = make_random_words("short", 49)
    texts = [base] * 80 + [apply_random_edits(base, n, 3) for n in range(40)]
    texts += [
        make_random_words(n, 30)
        + (common if n % 3 else short)
        + make_random_words(f"{n}", 30)
        for n in range(90)
    ]
    texts += [
        make_random_words("long", 200_000) + base[:60],
        make_random_words("long", 200_000)[-55:],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert_matches_brute_force(spark, dict(enumerate(texts)), 50, shard_words=3000)


def test_passage_shared_by_all_documents_does_not_skew_shards(
    spark, as_at_scale, monkeypatch
):
    sharded_dfs = []
    original_shard_fn = passages._sharded_stretches
    monkeypatch.setattr(
        passages,
        "_sharded_stretches",
        lambda *args: sharded_dfs.append(original_shard_fn(*args)) or sharded_dfs[0],
    )
    common = make_random_words("common", 55) + ["again"] * 200
    texts = {
        n: " ".join(make_random_words(n, 40) + common + make_random_words(f"{n}", 40))
        for n in range(1500)
    }

    assert_matches_brute_force(spark, texts, 50, shard_words=2000)

    assert max(Counter(row.shard for row in sharded_dfs[0].collect()).values()) < 100


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    assert index_by_id(remove_passages(spark, medium_tables)) == {
        n: (
            len(split_on_whitespace(texts[n])),
            len(removed),
            sha256(" ".join(get_retained_words(texts[n], removed))),
        )
        for n, removed in expected_removed_positions(texts, 50).items()
    }
