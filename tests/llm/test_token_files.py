import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from billwright.llm import token_files
from billwright.llm.elias_fano import EliasFano
from billwright.llm.jobs import export_token_ids
from billwright.llm.token_files import (
    TextEncoder,
    TokenShard,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_words,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return tokenizers / "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), max_size=700))
def test_elias_fano_round_trips_any_int64(values):
    restored = EliasFano.from_bytes(EliasFano.of(sorted(values)).to_bytes())
    assert restored.take(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_size_is_near_optimal():
    gaps = np.random.default_rng(0).integers(1, 2000, 100_000)
    gaps[5000] = 3_000_000
    encoded = EliasFano.of(np.cumsum(gaps))
    assert (encoded.take(np.arange(len(gaps))) == np.cumsum(gaps)).all()
    assert 8 * len(encoded.to_bytes()) / len(gaps) < np.log2(gaps.mean()) + 2.3
    with pytest.raises(IndexError):
        encoded.take([len(gaps)])
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(tokenizers, name):
    tokenizer = Tokenizer.from_file(str(tokenizers / name))
    encoder = TextEncoder(tokenizer.to_str())
    special_tokens = ["<|endoftext|>", "<|ENDOFTEXT|>"]
    fragments = (
        st.sampled_from([*" \n\t'sE.1\x01\x1c\u0301\u00a0Σ,J\u030cÉß", *special_tokens])
        | st.text()
    )

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_encodings_match(texts):
        ids, offsets = encoder.ids(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, as_at_scale, tmp_path, vocabulary, encode
):
    rows = [
        (7 * n - 300, " ".join(make_random_words(n, n % 40))) for n in range(200, 0, -1)
    ]
    rows += [(2**62 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id"),
        rows[0],
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)

    manifest = write_token_files(
        docs_df, str(tmp_path), vocabulary, 1, shard_tokens=900
    ).collect()
    # Simulate an orphaned shard left by a failed task attempt.
    (tmp_path / "0000000-00000-lost.tokens").write_bytes(b"\x01\x00")
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    assert [(row.doc_id, row.ids) for row in actual] == [
        (n, encode(text)) for n, text in rows
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(manifest) > 10
    with pa.OSFile(str(tmp_path / min(manifest).shard)) as file:
        assert TokenShard(file).tokens(3, 4).tolist() == actual[3].ids
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary, 1)


def test_task_retry_after_shard_write_does_not_duplicate_rows(
    spark, tmp_path, vocabulary, encode, monkeypatch
):
    write_shard = token_files._write_shard

    def fail_first_attempt(*args):
        counts = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost for the test")
        return counts

    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt)
    manifest_df = write_token_files(
        make_documents_df(spark, ["a b", "c"]), str(tmp_path), vocabulary, 1
    )

    assert len(list(tmp_path.glob("*.tokens"))) == 2 * manifest_df.count()
    actual = index_by_id(read_token_files(spark, str(tmp_path)))
    assert actual == {0: (0, 3, encode("a b")), 1: (3, 2, encode("c"))}


def test_large_token_ids_empty_input_and_truncated_files(spark, tmp_path, vocabulary):
    write_token_files(
        make_documents_df(spark, [""]), f"{tmp_path}/wide", vocabulary, 70_000
    )
    assert read_token_files(spark, f"{tmp_path}/wide").collect() == [
        (0, 0, 1, [70_000])
    ]
    write_token_files(make_documents_df(spark, []), f"{tmp_path}/none", vocabulary, 1)
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
    with pytest.raises(ValueError):
        TokenShard(
            pa.BufferReader(next(tmp_path.glob("wide/*.tokens")).read_bytes()[:-1])
        )


def test_export_token_ids_on_sample_corpus(spark, small_tables, encode):
    expected, start = {}, 0
    for row in sorted(
        read_table_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode(row["text"])
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert index_by_id(export_token_ids(spark, small_tables)) == expected
