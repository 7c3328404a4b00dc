"""Test that sequence packing preserves every token, fills sequences and balances attention cost."""

import itertools
import random
import statistics
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pingtrail.llm import queries
from pingtrail.llm.packing import (
    AttentionCost,
    Piece,
    pack_documents,
    explode_pieces,
    plan_sequences,
)
from tests.llm.brute_force import as_bytes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows

COST = AttentionCost()


def check_contiguous_sizes(spans):
    """Assert that each key's ``key, start, length`` spans are contiguous from 0 and return the total length per key."""
    sizes = Counter()
    for key, start, length in sorted(spans):
        assert start == sizes[key] and length > 0
        sizes[key] += length
    return sizes


@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 16))
def test_plan_assigns_each_token_once_using_fewest_sequences(sizes, capacity):
    pieces = plan_sequences(sizes, capacity, COST)
    assert check_contiguous_sizes(
        (piece.document, piece.start, piece.length) for piece in pieces
    ) == dict(enumerate(sizes))
    sequence_sizes = check_contiguous_sizes(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_sizes.values(), default=0) <= capacity and len(
        sequence_sizes
    ) == -(-sum(sizes) // capacity)


def test_plan_prefers_lowest_cost_sequence_with_capacity_over_emptiest():
    assert plan_sequences([1, 6, 3, 4], 10, AttentionCost(linear=0, quadratic=1)) == [
        Piece(sequence=0, offset=0, document=1, start=0, length=6),
        Piece(sequence=1, offset=0, document=3, start=0, length=4),
        Piece(sequence=1, offset=4, document=2, start=0, length=3),
        Piece(sequence=1, offset=7, document=0, start=0, length=1),
    ]


def test_plan_has_lower_cost_variance_and_fewer_splits_than_concatenation():
    sizes = [int(random.Random(seed).triangular(20, 1500, 100)) for seed in range(3000)]
    pieces = plan_sequences(sizes, 2048, COST)
    balanced_costs = Counter()
    concatenated_costs = Counter()
    for piece in pieces:
        balanced_costs[piece.sequence] += COST(piece.length)
    boundaries = sorted({*itertools.accumulate(sizes), *range(0, sum(sizes), 2048)})
    for start, stop in itertools.pairwise(boundaries):
        concatenated_costs[start // 2048] += COST(stop - start)
    del concatenated_costs[max(concatenated_costs)]
    assert statistics.pstdev(balanced_costs.values()) < 0.8 * statistics.pstdev(
        concatenated_costs.values()
    )
    assert len(pieces) - len(sizes) < len(boundaries) - 1 - len(sizes)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, word_vocabulary):
    tokenizer = Tokenizer.from_buffer(word_vocabulary)
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id].update(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    sequences_df = pack_documents(
        make_edge_case_documents(spark),
        word_vocabulary,
        1,
        capacity=256,
        pool_bytes=2000,
    )
    pieces = explode_pieces(sequences_df).collect()
    for piece in pieces:
        actual[piece.doc_id].update(memoryview(piece.ids).cast("I"))
    assert actual == expected
    sequence_sizes = check_contiguous_sizes(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert (
        sequence_sizes
        == dict(collect_sorted_rows(sequences_df, "sequence_id", "n_tokens"))
        and max(sequence_sizes.values()) == 256
    )
    assert pack_documents(
        make_edge_case_documents(spark, []), word_vocabulary, 1
    ).isEmpty()


def test_packing_is_independent_of_row_order_and_partitioning(spark, word_vocabulary):
    rows = [(doc_id, prose(doc_id, words=5 + 7 * doc_id)) for doc_id in range(40)]
    input_dfs = make_documents(spark, rows).coalesce(1), make_documents(
        spark, rows[::-1]
    ).repartition(7)
    coalesced_rows, repartitioned_rows = (
        collect_sorted_rows(
            explode_pieces(pack_documents(df, word_vocabulary, 1, capacity=512))
        )
        for df in input_dfs
    )
    assert coalesced_rows == repartitioned_rows


def test_packed_pieces_query_on_sample_corpus(
    spark, corpus_dir, sample_texts, word_vocabulary
):
    tokenizer = Tokenizer.from_buffer(word_vocabulary)
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in sample_texts.items()
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start :][: piece.length])
        )
    assert check_contiguous_sizes(piece[:3] for piece in pieces) == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequence_sizes = check_contiguous_sizes(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(
        sequence_sizes.values()
    ) == 2048 and sequence_sizes.total() > 0.995 * 2048 * len(sequence_sizes)
