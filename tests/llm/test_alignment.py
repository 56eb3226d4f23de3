"""Test token alignment against whole-text tokenization by both libraries and brute-force links."""

import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyloom.llm.alignment import align_tokenizers
from keyloom.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from keyloom.llm.tokenizer_pair import TokenizerPair
from keyloom.llm.vocabulary import read_vocabulary
from tests.llm.corpora import create_docs_df, make_edge_case_docs, generate_text
from tests.support import assert_rows

A = Tokenizer.from_buffer(read_vocabulary(BYTE_TOKENIZER))
A.encode_special_tokens = True
PIECE_TOKENIZER = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
TOKENIZER_PAIR = TokenizerPair(
    read_vocabulary(BYTE_TOKENIZER), read_vocabulary(PIECE_MODEL)
)
FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003▁.,;!?'s7é日🧶\0",
    "  ",
    "the",
    "'ll",
    "<s>",
    "...",
]


def piece_bytes(piece):
    byte_match = re.fullmatch("<0x(..)>", piece)
    return (
        bytes.fromhex(byte_match[1]) if byte_match else piece.replace("▁", " ").encode()
    )


def get_tokens_by_end_offset(text):
    """Return a mapping from end byte offset to token ID for each tokenizer."""
    if (
        not text
        or b"".join(map(piece_bytes, PIECE_TOKENIZER.encode(text, out_type=str)))
        != f" {text}".encode()
    ):
        return {}, {}
    encoding_a = A.encode(f" {text}", add_special_tokens=False)
    ids_b = PIECE_TOKENIZER.encode(text)
    ends_b = accumulate(
        len(piece_bytes(PIECE_TOKENIZER.id_to_piece(token_id))) for token_id in ids_b
    )
    return dict(zip(accumulate(map(len, encoding_a.tokens)), encoding_a.ids)), dict(
        zip(ends_b, ids_b)
    )


def get_token_links(tokens_a, tokens_b):
    def get_token_end_per_byte(ends):
        return [end for start, end in zip([0, *ends], ends) for _ in range(start, end)]

    return [
        (tokens_a[end_a], tokens_b[end_b])
        for end_a, end_b in set(
            zip(get_token_end_per_byte(tokens_a), get_token_end_per_byte(tokens_b))
        )
    ]


def get_alignment_groups(tokens_a, tokens_b):
    def format_groups(tokens, other_tokens):
        return "".join(
            f"{tokens[end]}{';' if end in other_tokens else ','}" for end in tokens
        ).split(";")[:-1]

    return list(
        map(
            "|".join,
            zip(format_groups(tokens_a, tokens_b), format_groups(tokens_b, tokens_a)),
        )
    )


def brute_force_alignment(docs):
    tokens = [get_tokens_by_end_offset(text) for _, text in docs]
    links = [get_token_links(tokens_a, tokens_b) for tokens_a, tokens_b in tokens]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    documents = []
    for (doc_id, _), (tokens_a, tokens_b), doc_links in zip(docs, tokens, links):
        groups = get_alignment_groups(tokens_a, tokens_b)
        n_best = sum(counts[link] == max_counts[link[1]] for link in doc_links)
        sizes = map(len, (tokens_a, tokens_b, groups, doc_links))
        documents.append(
            (doc_id, *sizes, n_best, sum(map(counts.get, doc_links)), ";".join(groups))
        )
    return documents, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


def assert_matches_brute_force(spark, docs, extra=(), **options):
    result = align_tokenizers(
        create_docs_df(spark, docs, extra), BYTE_TOKENIZER, PIECE_MODEL, **options
    )
    expected_documents, expected_pairs = brute_force_alignment(docs)
    assert_rows(result.documents, expected_documents)
    assert_rows(result.pairs, expected_pairs)


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_chunked_encoding_matches_whole_text_encoding(texts):
    encoded = TOKENIZER_PAIR.encode(pa.chunked_array([texts], pa.string()))
    for tokenizer_index, ids in enumerate(encoded):
        assert ids.to_pylist() == [
            list(get_tokens_by_end_offset(text)[tokenizer_index].values())
            for text in texts
        ]


def test_encodes_whole_text_when_pre_tokenizer_regex_is_disabled():
    no_regex_tokenizer = Tokenizer.from_str(A.to_str())
    no_regex_tokenizer.pre_tokenizer.use_regex = False
    pair = TokenizerPair(
        no_regex_tokenizer.to_str().encode(), PIECE_TOKENIZER.serialized_model_proto()
    )
    text = "a.\n\nb, c"
    ids, _ = pair.encode(pa.chunked_array([[text]]))
    assert (
        ids.to_pylist()
        == [no_regex_tokenizer.encode(f" {text}").ids]
        != [A.encode(f" {text}").ids]
    )


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0])
def test_edge_cases_with_broadcast_or_joined_counts(
    spark, many_blocks, max_broadcast_pairs
):
    docs = [
        (n, generate_text(n % 7, 10 * n)) for n in range(30)
    ] + make_edge_case_docs()
    docs += [
        (40, "<|endoftext|> <s></s> <0x41>"),
        (41, "lost ▁ mark"),
        (42, " "),
        (43, "a "),
    ]
    extra_columns = ["row", "pair", "n_links", "groups", "steps"]
    assert_matches_brute_force(
        spark, docs, extra_columns, max_broadcast_pairs=max_broadcast_pairs
    )


def test_long_text_with_counts_flushed_early(spark, monkeypatch):
    monkeypatch.setattr("keyloom.llm.alignment._MAX_HELD_COUNTS", 100)
    assert_matches_brute_force(
        spark, [(1, generate_text(1, 40_000)), (2, "x" * 20_000), (3, "short")]
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_null_input(spark, docs):
    assert_matches_brute_force(spark, docs)


def test_first_tokenizer_must_be_byte_level(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokenizers(create_docs_df(spark, []), WORD_TOKENIZER, PIECE_MODEL)
