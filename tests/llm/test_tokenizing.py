"""Tests that word-by-word tokenization matches encoding the full text."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from keyloom.llm.jobs import WORD_TOKENIZER
from keyloom.llm.tokenizing import batch_tokenizer
from keyloom.llm.vocabulary import read_vocabulary

TOKENIZER_JSON = read_vocabulary(WORD_TOKENIZER).decode()
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
TOKENIZE = batch_tokenizer(TOKENIZER_JSON)


def assert_matches_full_text_encoding(tokenize, tokenizer, texts):
    tokens = tokenize([text.encode() for text in texts])
    actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


LATIN1_TEXT = st.text(st.characters(max_codepoint=255), max_size=30)
WORD_LIKE_TEXT = st.text("aAsßÉÿµªJ̌́İΣ'., \n", max_size=30)


@settings(max_examples=150)
@given(
    st.lists(
        LATIN1_TEXT | WORD_LIKE_TEXT | st.text(max_size=30), min_size=1, max_size=10
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert_matches_full_text_encoding(TOKENIZE, TOKENIZER, texts)


def test_respects_added_tokens_and_multi_character_normalizers():
    with_added_token = Tokenizer.from_str(TOKENIZER_JSON)
    with_normalizer = Tokenizer.from_str(TOKENIZER_JSON)
    with_added_token.add_tokens(["oomk"])
    with_normalizer.normalizer = normalizers.Replace("oo", "u")
    for tokenizer in (with_added_token, with_normalizer):
        assert_matches_full_text_encoding(
            batch_tokenizer(tokenizer.to_str()), tokenizer, ["loomkey, loom."]
        )
