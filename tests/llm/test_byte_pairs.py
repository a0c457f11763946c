import base64
import random
import sys
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col, lit

from billwright.llm.byte_pairs import BytePairCodec, merge_pairs
from billwright.llm.jobs import encode_byte_pairs
from billwright.llm.pieces import ID_TYPE, PieceCache
from billwright.llm.pretokenizer import SPLIT_PATTERN, Pretokenizer
from billwright.llm.words import TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_words,
    sha256,
    read_table_rows,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def ranks(tokenizers):
    lines = (tokenizers / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pretokenize_texts(texts):
    tokenized = Pretokenizer().split(pa.array(texts))
    pieces = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        pieces[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'slreé7.", repeat=length)
    ]
    pattern = regex.compile(SPLIT_PATTERN)
    assert pretokenize_texts(texts) == [
        list(map(str.encode, pattern.findall(text))) for text in texts
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tokenized = Pretokenizer().split(
            pa.array([prefix + char for char in characters])
        )
        matched_chars = "".join(
            characters[i] for i in np.flatnonzero(tokenized.sizes == 1)
        )
        assert (
            matched_chars
            == bytes(matcher.encode_ordinary("".join(characters))).decode()
        )


def test_merge_pairs_matches_tiktoken_for_short_and_long_pieces(ranks, library):
    rng = random.Random(0)
    for length, alphabet in product(
        [1, 2, 9, 64, 65, 700], ["a", "ab", "etaoinsh", "éñ语e"]
    ):
        for _ in range(10):
            piece = "".join(rng.choices(alphabet, k=length))
            assert merge_pairs(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_cache_reuses_encoded_pieces_and_returns_correct_ids_when_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [np.array(list(word.encode()), ID_TYPE).tobytes() for word in words]

    cache = PieceCache(encode, capacity=4)
    for text in ("a b a", "b c d e", "a e"):
        assert (
            bytes(cache.ids(TokenizedTexts.of(pa.array([text])))[0].tolist()).decode()
            == text[::2]
        )
    assert cache_misses == list("abcdee")


def test_edge_case_rows_round_trip_with_correct_offsets(spark, ranks, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "they're <|endoftext|> WE'LL  \n x",
        " ".join(make_random_words(0, 250_000)),
    ]
    codec = BytePairCodec(ranks)
    docs_df = make_documents_df(spark, [*texts, (None, "a"), (None, "a")], True)
    encoded_df = docs_df.select("text", codec.encode().alias("tokens"))
    rows = encoded_df.select("*", codec.decode(col("tokens.ids"))).collect()
    assert len(rows) == len(texts) + 2
    for text, (ids, offsets), decoded in rows:
        assert ids == library.encode_ordinary(text or "")
        assert (
            offsets == [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1]
        )
        assert decoded == (text or "").encode()
    assert make_documents_df(spark, []).select(codec.encode()).collect() == []


def test_decode_handles_ranges_invalid_utf8_and_unknown_ids(spark, ranks):
    codec = BytePairCodec(ranks)
    decoded_range = codec.decode_between(codec.encode(), lit(3), lit(7))
    assert (
        make_documents_df(spark, ["one two three"]).select(decoded_range).first()[0]
        == b" two"
    )
    # Synthetic input containing invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_utf8_df.select(codec.decode(codec.encode()["ids"])).first()[0]
        == "a\ufffdb".encode()
    )
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([ranks[b"a"], None, -5, 10**6],)]
    )
    assert sorted(ids_df.select(codec.decode(col("ids"))).collect()) == [
        (b"",),
        (b"a",),
    ]


def test_sample_corpus_matches_tiktoken(spark, small_tables, library):
    expected = {}
    for row in read_table_rows(small_tables, "documents"):
        ids = library.encode_ordinary(row["text"])
        expected[row["doc_id"]] = (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(row["text"]),
        )
    assert index_by_id(encode_byte_pairs(spark, small_tables)) == expected
