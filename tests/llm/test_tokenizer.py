"""Tests that the prefix-table tokenizer exactly matches SentencePiece token IDs and decoded text."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from matinee.llm import queries
from matinee.llm.tokenizer import PrefixTable, decode, decoded, encode
from matinee.llm.vocabulary import DEFAULT_MODEL
from tests.llm import corpus

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
)
PIECES = st.integers(0, REFERENCE_TOKENIZER.vocab_size() - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
REPEATED_CHARS = st.builds(
    str.__mul__, st.sampled_from(" ▁a=-.\n\té😀\0"), st.integers(1, 70)
)
TEXTS = st.lists(PIECES | REPEATED_CHARS | st.text(max_size=5), max_size=8).map("".join)
# IDs of control tokens, the unknown token, spaces (as a byte and as pieces), and the whitespace marker's bytes.
SPECIAL_IDS = st.sampled_from([0, 1, 2, 35, 28705, 259, 229, 153, 132])


@pytest.fixture(scope="module")
def table(vocabulary):
    return PrefixTable(vocabulary)


@settings(deadline=None, max_examples=200, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=10), add_end=st.booleans())
def test_encode_matches_sentencepiece(table, texts, add_end):
    assert table.encode(
        pa.array(texts), add_end
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts, add_eos=add_end)


@settings(deadline=None, max_examples=200, database=None)
@given(
    lists=st.lists(
        st.lists(SPECIAL_IDS | st.integers(3, 400), max_size=6), min_size=1, max_size=10
    )
)
def test_decode_matches_sentencepiece(vocabulary, lists):
    texts = decoded(pa.array(lists, pa.list_(pa.int32())), vocabulary)
    assert texts.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in lists]


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        " ".join(corpus.generate_words(1, 400_000)),
        "twice",
        "twice",
    ]
    docs = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, texts, [None] * len(texts))
    )
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    assert [row.ids for row in rows] == [
        REFERENCE_TOKENIZER.encode(text or "", add_eos=True) for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    corpus.assert_conflicting_columns_preserved(rows)


def test_decode_skips_null_and_out_of_range_ids(spark, vocabulary):
    input_rows = [
        (None,),
        ([],),
        ([None, -1, 10**6, *REFERENCE_TOKENIZER.encode("still here")],),
    ]
    rows = decode(
        corpus.table(spark, input_rows, "ids array<long>"), vocabulary
    ).collect()
    assert [row.decoded for row in rows] == ["", "", "still here"]


def test_empty_table(spark):
    assert (
        queries.with_round_trip(corpus.create_documents_df(spark, [])).collect() == []
    )


def test_job_digests_match_sentencepiece(spark, given_folder):
    docs = corpus.given(given_folder)
    expected = [
        (
            doc_id,
            len(ids),
            corpus.sha256(" ".join(map(str, ids))),
            corpus.sha256(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in zip(
            docs.doc_id,
            REFERENCE_TOKENIZER.encode(docs.text.fillna("").tolist(), add_eos=True),
        )
    ]
    assert sorted(
        map(tuple, queries.tokenize_documents(spark, given_folder).collect())
    ) == sorted(expected)
