import pytest

import corpus_pipeline
from billwright.storage.scratch import checkpoint_to_parquet
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_words,
    sha256,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_quality_text(seed, suffix=""):
    return " ".join(make_random_words(seed, 80 + seed)) + suffix + "."


def make_spam_text(seed):
    """Generate synthetic spam text."""
    return " ".join(f"{word}$$$" for word in make_random_words(seed, 3) * 30)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: make_spam_text(n) if n % 4 == 0 else make_quality_text(n) for n in range(60)
    }
    # The email address is synthetic test data.
    texts |= {
        100: make_quality_text(1),
        101: make_quality_text(2, " more"),
        102: make_quality_text(70, " pat@example.com"),
    }
    texts |= {200 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)} | {
        None: make_quality_text(71)
    }
    rows = [
        (n, text, None, None if n == 102 else "web", 0) for n, text in texts.items()
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )

    stage_dfs = [
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[3]]))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_parquet(stage(spark, stage_dfs[-1], str(corpus_dir)))
        )
    return stage_dfs


def ids(df):
    return [row.doc_id for row in df.filter("doc_id < 200").orderBy("doc_id").collect()]


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])


def test_filters_spam_then_removes_duplicates(stages):
    non_spam_ids = [n for n in range(60) if n % 4]
    assert ids(stages[1]) == sorted([*non_spam_ids, 3, 100, 101, 102])
    assert ids(stages[2]) == [*non_spam_ids, 102]


def test_redaction_changes_only_pii(stages):
    original_texts = {row.doc_id: row.text for row in stages[2].collect()}
    redacted_rows = stages[3].collect()
    assert {row.doc_id: row.text for row in redacted_rows} == original_texts | {
        102: make_quality_text(70, " [EMAIL]")
    }
    assert all(row.n_chars == len(row.text) for row in redacted_rows if row.text)


def test_mixture_is_applied_and_tokenized_losslessly(stages):
    assert ids(stages[4]).count(102) == 3
    expected_hashes = [
        (row.doc_id, sha256(row.text or "")) for row in stages[4].collect()
    ]
    assert to_multiset(stages[5].select("doc_id", "decoded_sha256")) == to_multiset(
        expected_hashes
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
