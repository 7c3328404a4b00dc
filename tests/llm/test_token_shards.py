"""Test that grammar compression and shard stores round-trip token ids losslessly and support random access."""

import itertools
import zlib

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pingtrail.llm import documents as layout
from pingtrail.llm import queries, token_shards
from pingtrail.llm.grammar import compress
from tests.llm.brute_force import as_bytes
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import sort_rows, collect_sorted_rows

PHRASES = st.sampled_from(
    [[0], [7], [7] * 5, [1, 2], [1, 2, 3], [2, 1, 2, 1], [70_000, 3]]
)


def text_hash(text):
    return int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
    )


def expected_store_rows(rows, vocabulary):
    """Return the ``doc_id, start, n_tokens, ids`` tuples expected in a shard store built from ``rows``."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, text_hash(row[1]))
    )
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_rows
    ]
    starts = itertools.accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(token_ids), as_bytes(token_ids))
        for (doc_id, _), start, token_ids in zip(sorted_rows, starts, encoded_docs)
    ]


@given(st.lists(PHRASES, max_size=80), st.data())
def test_grammar_decodes_any_token_range(phrases, data):
    ids = [token_id for phrase in phrases for token_id in phrase]
    grammar = compress(np.array(ids, np.uint32))
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([10, 20, 30] * 4 + [20, 30, 40], np.uint32))
    assert grammar.terminals.tolist() == [10, 20, 30, 40]
    assert list(zip(grammar.lefts, grammar.rights, grammar.lengths)) == [
        (1, 2, 2),
        (0, 4, 3),
    ]
    assert grammar.sequence.tolist() == [5, 5, 5, 5, 4, 3]
    with pytest.raises(IndexError):
        grammar.decode(0, 16)


def test_compress_handles_long_runs_and_large_alphabets():
    long_run_grammar = compress(np.zeros(100_001, np.uint32))
    assert len(long_run_grammar.sequence) + len(long_run_grammar.lefts) < 40
    ids = np.tile(np.arange(70_000, dtype=np.uint32), 4)
    large_alphabet_grammar = compress(ids)
    assert len(large_alphabet_grammar.sequence) < 100 and np.array_equal(
        large_alphabet_grammar.decode(0, len(ids)), ids
    )


def test_edge_case_rows_round_trip_by_full_scan_id_range_and_token_range(
    spark, byte_vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MODEST_TASK_BYTES", 100_000)
    store_path = str(tmp_path / "store")
    expected = expected_store_rows(EDGE_CASE_ROWS, byte_vocabulary)
    token_shards.write_token_shards(
        make_edge_case_documents(spark),
        store_path,
        byte_vocabulary,
        0,
        shard_bytes=1500,
    )
    assert (
        token_shards.read_shards(spark, store_path).select("part").distinct().count()
        > 1
    )
    assert collect_sorted_rows(
        token_shards.read_documents(spark, store_path)
    ) == sort_rows(expected)
    expected_in_range = [row for row in expected if row[0] in range(2, 6)]
    assert (
        collect_sorted_rows(
            token_shards.read_documents(spark, store_path, between=(2, 5))
        )
        == expected_in_range
    )
    range_bytes = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            token_shards.read_token_range(spark, store_path, 150, 1234)
        )
    )
    assert range_bytes == b"".join(row[3] for row in expected)[4 * 150 : 4 * 1234]


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, byte_vocabulary, tmp_path
):
    store_path = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        token_shards.read_documents(spark, store_path)
    token_shards.write_token_shards(
        make_edge_case_documents(spark, []), store_path, byte_vocabulary, 0
    )
    assert token_shards.read_documents(spark, store_path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_shards.write_token_shards(
            make_edge_case_documents(spark), store_path, byte_vocabulary, 0
        )


def test_store_is_smaller_than_uncompressed_16_bit_ids(
    spark, sample_texts, byte_vocabulary, tmp_path
):
    token_shards.write_token_shards(
        make_documents(spark, sample_texts.items()), str(tmp_path), byte_vocabulary, 0
    )
    total_tokens = sum(
        count
        for (count,) in collect_sorted_rows(
            token_shards.read_shards(spark, str(tmp_path)), "n_tokens"
        )
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.6 * 2 * total_tokens
    )


def test_stored_tokens_query_on_sample_corpus(
    spark, corpus_dir, sample_texts, byte_vocabulary
):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_store_rows(sample_texts.items(), byte_vocabulary)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, corpus_dir)) == expected
