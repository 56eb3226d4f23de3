"""Test suffix-array encoding against the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keyloom.llm.jobs import PIECE_MODEL
from keyloom.llm.piece_codec import PieceCodec, Segmenter, find_occurrences
from keyloom.llm.piece_model import PieceModel
from keyloom.llm.vocabulary import read_vocabulary
from tests.llm.corpora import create_docs_df, make_edge_case_docs, generate_text
from tests.support import assert_rows, create_df

REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(PieceModel.from_proto(read_vocabulary(PIECE_MODEL)))


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, PIECE_MODEL)


@settings(max_examples=200)
@given(
    st.text("ab\0", max_size=80),
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 30))),
)
def test_suffix_array_finds_every_occurrence(text, spans):
    patterns = ["ba", *(text[start : start + length] or "a" for start, length in spans)]
    data = np.frombuffer(text.encode() + b"\xff", np.uint8)
    actual = zip(
        *(column.tolist() for column in find_occurrences(data, pa.array(patterns)))
    )
    candidates = [
        (start, n) for start in range(len(text)) for n in range(len(patterns))
    ]
    assert sorted(actual) == [
        (start, n) for start, n in candidates if text.startswith(patterns[n], start)
    ]


@settings(max_examples=25)
@given(st.lists(st.text(max_size=50), max_size=30))
def test_encoding_matches_sentencepiece(segmenter, texts):
    assert segmenter.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_concatenated_pieces_and_long_repeats_match_sentencepiece(segmenter):
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id)
        for piece_id in range(REFERENCE_TOKENIZER.get_piece_size())
    ]
    texts = pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(10_000)]
    texts += [f"x{char * n}y" for char in " -=.a\n" for n in range(1, 150)]
    texts += ["".join(rng.choices("etaoinsh", k=3000)), "ab" * 20_000, " " * 20_001]
    encoded = segmenter.encode(pa.array(texts))
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts, num_threads=1)
    assert segmenter.decode(encoded).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_edge_cases_and_long_text_round_trip(spark, codec):
    docs = [*make_edge_case_docs(), (1, (generate_text(1, 3000) + "\n") * 50)]
    encoded_df = create_docs_df(spark, docs, ["ids"]).withColumn(
        "ids", codec.encode("text")
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), text or "")
        for doc_id, text in docs
    ]
    assert_rows(encoded_df.select("doc_id", "ids", codec.decode("ids")), expected)


def test_decodes_special_invalid_and_null_ids(spark, codec):
    word_id, space_id, lead_byte_id = (
        REFERENCE_TOKENIZER.piece_to_id(piece)
        for piece in ("▁word", "<0x20>", "<0xC3>")
    )
    id_sequences = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_id, word_id],
        [word_id, lead_byte_id],
        [1],
        [],
    ]
    expected = [(ids, REFERENCE_TOKENIZER.decode(ids)) for ids in id_sequences[:-1]] + [
        ([], ""),
        (None, ""),
    ]
    expected.append(([None, -1, 10**6], REFERENCE_TOKENIZER.decode([0, 0, 0])))
    ids_df = create_df(spark, "ids array<int>", [(ids,) for ids, _ in expected])
    assert_rows(ids_df.select("ids", codec.decode("ids")), expected)


def test_empty_input(spark, codec):
    assert (
        create_docs_df(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )
