"""Tests that results are unchanged when Spark retries failed tasks."""

from functools import partial

import pytest
from pyspark import TaskContext

from keyloom.llm import arrays, blocks
from keyloom.llm.alignment import align_tokenizers
from keyloom.llm.collocations import count_phrases
from keyloom.llm.jaccard import near_duplicates
from keyloom.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL
from keyloom.llm.minhash import minhash_duplicates
from keyloom.llm.suffix_dedup import remove_repeated_bytes
from keyloom.llm.warc import index_pages, read_archives, write_archives
from keyloom.llm.window_dedup import remove_repeated_windows
from tests.llm.corpora import create_docs_df, replace_random_words, generate_text
from tests.support import assert_rows, create_df, collect_sorted_rows


def aligned(docs):
    return align_tokenizers(docs, BYTE_TOKENIZER, PIECE_MODEL).documents


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates,
        remove_repeated_bytes,
        remove_repeated_windows,
        minhash_duplicates,
        partial(count_phrases, min_count=2),
        aligned,
    ],
)
def test_python_task_retries_do_not_change_results(spark, monkeypatch, operator):
    texts = (
        replace_random_words(generate_text(n % 3, 150), n, n % 2) for n in range(12)
    )
    docs_df = create_docs_df(spark, enumerate(texts), ["lang"])
    expected = collect_sorted_rows(operator(docs_df))
    original_table_of = arrays.table_of

    def fail_first_attempt(columns, schema):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")
        return original_table_of(columns, schema)

    for module in (arrays, blocks):
        monkeypatch.setattr(module, "table_of", fail_first_attempt)
    assert collect_sorted_rows(operator(docs_df)) == expected


def test_partial_archive_from_failed_task_is_not_read(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    rows = [(n, "u", generate_text(n, 30)) for n in range(20)]
    pages_df = create_df(spark, "page_id bigint, url string, html string", rows)
    write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
        str(tmp_path / "archives"),
    )
    index_df = index_pages(read_archives(spark, str(tmp_path / "archives")))
    assert_rows(index_df.select("page_id", "error"), [(n, None) for n in range(20)])
