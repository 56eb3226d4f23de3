"""Test that sequence packing emits every token once, in order, with minimum-cost cuts."""

import itertools
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom.llm.jobs import WORD_TOKENIZER
from keyloom.llm.packing import (
    Packing,
    assemble_sequences,
    find_min_cost_cuts,
    pack_documents,
)
from keyloom.llm.vocabulary import read_vocabulary
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    rank_of,
)
from tests.support import collect_sorted_rows

TOKENIZER = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))


def ids_of(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_complete_and_ordered(pieces, docs, sequence_length, tokenizer=TOKENIZER):
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    for _, sequence_pieces in itertools.groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        offset = 0
        for piece in sequence_pieces:
            assert piece.offset == offset
            offset += piece.length
        assert offset <= sequence_length

    piece_iter = iter(pieces)
    for doc_id, text in sorted(docs, key=lambda doc: (rank_of(doc[0]), doc[1] or "")):
        expected, actual = ids_of(text, tokenizer), []
        while len(actual) < len(expected):
            piece = next(piece_iter)
            assert piece[:4] == (
                doc_id,
                len(actual),
                len(piece.ids) // 4,
                len(expected),
            )
            actual += np.frombuffer(piece.ids, "<u4").tolist()
        assert actual == expected
    assert next(piece_iter, None) is None


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_min_cost_cuts_match_brute_force(steps):
    positions = [0, *itertools.accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        pairs = itertools.pairwise(cuts)
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else np.inf
            for start, end in pairs
        )

    inner_positions = positions[1:-1]
    candidates = (
        cuts
        for n in range(len(inner_positions) + 1)
        for cuts in itertools.combinations(inner_positions, n)
    )
    selected_cuts = find_min_cost_cuts(positions, list(penalties.values()), 10)
    assert (selected_cuts[0], selected_cuts[-1]) == (0, positions[-1])
    assert compute_cost(selected_cuts) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in candidates
    )


def test_edge_case_packing_is_independent_of_input_partitioning(spark):
    docs = [
        (n * n - 50, generate_text(n, n % 70)) for n in range(200)
    ] + make_edge_case_docs()
    docs.append((40_000, "IT'S a<|endoftext|>b ΟΔΟΣ J̌ ́x 12,5 z\x1cq!!\n\n'll"))
    docs_df = create_docs_df(spark, docs, ["lane", "id", "ids", "offset"])
    pieces = pack_documents(docs_df, WORD_TOKENIZER, Packing(length=128), lane_docs=32)
    assert_complete_and_ordered(pieces, docs, 128)
    assert len({piece.sequence_id >> 32 for piece in pieces.collect()}) > 3
    coalesced_pieces = pack_documents(
        docs_df.coalesce(1), WORD_TOKENIZER, Packing(length=128), lane_docs=32
    )
    assert collect_sorted_rows(coalesced_pieces) == collect_sorted_rows(pieces)


def test_long_texts_and_sentences_exceeding_sequence_length(spark):
    docs = [
        (1, (generate_text(1, 2000) + "\n") * 300),
        (2, "word " * 20_000),
        (3, "1" * 9000),
    ]
    assert_complete_and_ordered(
        pack_documents(create_docs_df(spark, docs), WORD_TOKENIZER), docs, 4096
    )


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark):
    docs_df = create_docs_df(
        spark, [(1, "a b. c"), (2, "a. b c d. e"), (3, "a b c d e. f g h i j k")]
    )
    pieces = pack_documents(docs_df, WORD_TOKENIZER, Packing(length=10))
    actual = collect_sorted_rows(
        pieces.select("sequence_id", "doc_id", "start", "length")
    )
    assert actual == [(0, 1, 0, 5), (1, 2, 0, 8), (2, 3, 0, 6), (3, 3, 6, 7)]
    first_sequence = (
        assemble_sequences(pieces, 10, pad_id=7).where("sequence_id = 0").first()
    )
    assert (
        np.frombuffer(first_sequence.ids, "<u4").tolist() == ids_of("a b. c") + [7] * 5
    )


def test_empty_input(spark):
    assert pack_documents(create_docs_df(spark, []), WORD_TOKENIZER).collect() == []


def test_whitespace_preserving_tokenizer(spark):
    tokenizer_name = "byte_bpe_50k.json"
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_name))
    docs = [*make_edge_case_docs(), (1, generate_text(1, 5000))]
    pieces = pack_documents(
        create_docs_df(spark, docs), tokenizer_name, Packing(length=128)
    )
    assert_complete_and_ordered(pieces, docs, 128, tokenizer)

    sentences = ["é é é é é é é é.", " b é b é b é b!", " c c c c c c c"]
    docs = create_docs_df(spark, [(1, "日本語"), (2, "".join(sentences))])
    pieces = pack_documents(
        docs, tokenizer_name, Packing(length=12, end_id=50256)
    ).where("doc_id = 2")
    token_ids = [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces.collect()]
    assert tokenizer.decode_batch(token_ids) == sentences


def test_rows_with_skewed_id_are_distributed_across_partitions(spark):
    docs = [((n, 300, None)[n % 3], generate_text(n, 3)) for n in range(600)]
    pieces = pack_documents(create_docs_df(spark, docs), WORD_TOKENIZER, lane_docs=48)
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 150
    assert [piece.doc_id for piece in pieces] == sorted(
        (doc[0] for doc in docs), key=rank_of
    )
    actual = Counter(
        (piece.doc_id, *np.frombuffer(piece.ids, "<u4")) for piece in pieces
    )
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text in docs)


def test_power_of_two_length_sequence_is_not_padded_by_default(spark):
    pieces = pack_documents(create_docs_df(spark, [(1, "a b c")]), WORD_TOKENIZER)
    assert len(assemble_sequences(pieces).first().ids) == 4 * 4
    assert (
        len(assemble_sequences(pieces, keep_powers_of_two=False).first().ids)
        == 4 * 4096
    )
