"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Doc = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words, with no passages shared between seeds."""
    rng = random.Random(seed)
    letters = "abcdeéfghiklmnoprstuß"
    words = ("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank_of(doc_id: int | None) -> float:
    """Return a nulls-last sort key for a document ID."""
    return float("inf") if doc_id is None else doc_id


def make_edge_case_docs() -> list[Doc]:
    """Build documents with null and duplicate IDs, duplicate rows, blank text and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "ONE"),
        (905, generate_text(905, 60)),
        (905, generate_text(905, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60) + " " + generate_text(907, 60)),
        (None, generate_text(905, 60)),
        (None, generate_text(908, 60)),
        (None, None),
        (-5, "nul\0byte no break 日本語 🧶 é " + generate_text(908, 60)),
    ]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with each extra column set to ``'x'``."""
    df = create_df(spark, "doc_id bigint, text string", docs).repartition(3)
    return df.withColumns({name: F.lit("x") for name in extra_cols})
