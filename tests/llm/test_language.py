import random
import zlib
from itertools import product

import numpy as np
import pytest

from billwright.llm.crf import forward_backward, likelihood_gradients
from billwright.llm.jobs import identify_languages
from billwright.llm.language import train_language_model
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    read_table_rows,
)
from tests.llm.support import with_conflicting_columns as clashing
from tests.support import create_df

# Three synthetic languages that share the word "no".
SYLLABLES = {
    "aa": "ka ki ku ta ti tu",
    "bb": "mor lon dor vel ren",
    "cc": "жа ши по ду ня",
}


def make_language_text(lang, word_count, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(
        "no" if position % 7 == 3 else word for position, word in enumerate(words)
    )


def make_labelled_rows():
    return [
        (n, make_language_text(lang, 80, n), lang, "s", 0)
        for n, lang in enumerate(list(SYLLABLES) * 12)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, None),
        (90, "kaki", None),
        (91, None, "zz"),
        (92, "12 !", "zz"),
    ]
    rows = make_labelled_rows() + [(*row, None, None) for row in edge_case_rows]
    return train_language_model(
        clashing(create_df(spark, DOCUMENT_SCHEMA, rows + rows[:2]))
    )


def predict_labels(spark, model, texts):
    docs_df = make_documents_df(spark, texts, clashing=True)
    return [
        prediction
        for _, prediction in sorted(docs_df.select("doc_id", model.label()).collect())
    ]


def compute_path_probabilities(scores, transitions):
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    weights = [
        np.exp(
            scores[range(len(path)), path].sum()
            + transitions[path[:-1], path[1:]].sum()
        )
        for path in map(np.array, paths)
    ]
    return dict(zip(paths, weights / np.sum(weights)))


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    expected = [
        sum(
            p * np.eye(3)[list(path)]
            for path, p in compute_path_probabilities(
                sequence_scores, transitions
            ).items()
        )
        for sequence_scores in np.split(scores, np.cumsum(lengths))
        if len(sequence_scores)
    ]
    assert np.allclose(
        forward_backward(scores, lengths, transitions)[1], np.concatenate(expected)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = (0, 0, 1, 0)
    epsilon = 1e-6
    params = [rng.normal(size=(4, 2)), rng.normal(size=(2, 2))]
    gradients = likelihood_gradients(
        params[0], np.array([4]), params[1], np.array(labels)
    )
    for param, gradient in zip(params, gradients):
        for index in np.ndindex(param.shape):
            base_log_likelihood = np.log(compute_path_probabilities(*params)[labels])
            param[index] += epsilon
            numerical_gradient = (
                np.log(compute_path_probabilities(*params)[labels])
                - base_log_likelihood
            ) / epsilon
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_spans_split_at_language_boundaries(spark, model):
    text = f"{make_language_text('aa', 20, 100)} 123\n{make_language_text('bb', 6, 101)} {make_language_text('cc', 9, 102)}"
    (prediction,) = predict_labels(spark, model, [text])
    assert list(map(tuple, prediction.spans)) == [
        ("aa", 0, 20),
        ("bb", 21, 27),
        ("cc", 27, 36),
    ]
    assert (prediction.lang, prediction.score) == (
        "aa",
        pytest.approx(20 / 35, abs=0.02),
    )


def test_context_disambiguates_word_shared_by_all_languages(spark, model):
    predictions = predict_labels(spark, model, ["katu no tiki", "morlon no velren"])
    assert [list(map(tuple, prediction.spans)) for prediction in predictions] == [
        [("aa", 0, 3)],
        [("bb", 0, 3)],
    ]
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_labels(
        spark,
        model,
        [f"{make_language_text('aa', 40_000)} {make_language_text('bb', 60_000)}"],
    )
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_labels(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, [])


def test_empty_tables(spark, model):
    untrained_model = train_language_model(create_df(spark, DOCUMENT_SCHEMA, []))
    assert (
        predict_labels(spark, untrained_model, ["katu", None]) == [("und", 0, [])] * 2
    )
    assert predict_labels(spark, model, []) == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if zlib.crc32(str(n).encode()) % 4 == 2 else lang, *rest)
        for n, text, lang, *rest in make_labelled_rows()
    ]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = index_by_id(
        identify_languages(spark, tmp_path).select("doc_id", "held_out", "lang_pred")
    )
    assert predictions == {
        n: (rows[n][2] == "leak", lang) for n, _, lang, *_ in make_labelled_rows()
    }


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(medium_tables, "documents")
    }
    predictions = identify_languages(spark, medium_tables).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.97
