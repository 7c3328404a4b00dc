"""Test word-by-word encoding against full-text encoding by the reference tokenizer libraries."""

import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from pingtrail.llm import queries, sentence_pieces, word_cache
from pingtrail.llm.sentence_pieces import (
    LibraryMismatch,
    PieceCodec,
    merge_symbols,
    piece_codec,
)
from pingtrail.llm.tokenizer import DocumentEncoder
from tests.llm.brute_force import as_bytes
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import make_df, sort_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|-_1▁",
    "  ",
    " " * 17,
    "the",
    "It",
    "'s",
    "'ll",
    "é",
    "́",
    "̸",
    "=",
    "Σ",
    "İ",
    "😀",
    "漢",
    " ",
    " ",
    "\u0085",
    "\x1c",
    "\x00",
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    max_size=5,
)
# Bias sampling towards unknown and control ids, the byte tokens for a space and é, and space-only pieces.
ANY_ID = st.sampled_from([0, 1, 2, 35, 172, 198, 259, 28705]) | st.integers(0, 600)


@pytest.fixture(scope="module", params=["word_vocabulary", "byte_vocabulary"])
def encoders(request):
    vocabulary = request.getfixturevalue(request.param)
    return DocumentEncoder(vocabulary), Tokenizer.from_buffer(vocabulary)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_proto=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model):
    return piece_codec(piece_model)


def assert_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:], 7)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_matches_reference_tokenizer(encoders, texts)


def test_cache_eviction_does_not_change_results(encoders, sample_texts, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 2000)
    for text in list(sample_texts.values())[:30]:
        assert_matches_reference_tokenizer(encoders, [text])


def test_encoder_rejects_vocabulary_incompatible_with_per_word_encoding(
    byte_vocabulary,
):
    config = json.loads(byte_vocabulary)
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="word by word"):
        DocumentEncoder(json.dumps(config).encode())


def test_merge_symbols_prefers_highest_score_then_leftmost_pair():
    assert merge_symbols("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": -1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": -1, "cd": -3, "bc": -2, "abcd": -9}) == ["abcd"]
    assert merge_symbols("", {}) == []


@given(TEXTS)
def test_codec_matches_sentencepiece(codec, library, texts):
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(as_bytes, expected))
    assert codec.decode(encoded).to_pylist() == list(map(library.decode, expected))


def test_incorrect_merge_raises_library_mismatch(piece_model, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, scores: list(word)
    )
    with pytest.raises(LibraryMismatch):
        PieceCodec(piece_model).encode(pa.array(["the"]))


def test_codec_rejects_non_bpe_model(piece_model):
    model = ModelProto.FromString(piece_model)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="merge pairs"):
        PieceCodec(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, piece_model):
    encoded_df = sentence_pieces.encode_documents(
        make_edge_case_documents(spark), piece_model, check_texts=True
    )
    with_null_df = encoded_df.union(
        make_df(spark, [(99, None)], "doc_id bigint, ids binary")
    )
    expected = [
        (doc_id, (text or "").replace("▁", " "))
        for doc_id, text in [*EDGE_CASE_ROWS, (99, "")]
    ]
    assert collect_sorted_rows(
        sentence_pieces.decode_documents(with_null_df, piece_model)
    ) == sort_rows(expected)
    assert sentence_pieces.encode_documents(
        make_edge_case_documents(spark, []), piece_model
    ).isEmpty()


def test_piece_round_trip_query_on_sample_corpus(
    spark, corpus_dir, sample_texts, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        hash_inputs = as_bytes(ids), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    rows = collect_sorted_rows(queries.piece_round_trip(spark, corpus_dir))
    assert rows == sorted(build_expected_row(*row) for row in sample_texts.items())
