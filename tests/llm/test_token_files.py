"""Tests for counting tokens in flat binary token files."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.token_files import count_tokens, list_token_files, write_token_files
from larder.llm.tokenizing import Vocabulary
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus


@pytest.mark.parametrize("block_tokens", [1, 7, 1000])
def test_merges_documents_across_block_boundaries(spark, tmp_path, block_tokens):
    np.array([9, 1, 2, 9, 9, *[9 << 8] * 30, 9, 4, 5], "<u2").tofile(
        tmp_path / "a b.tokens"
    )
    (tmp_path / "empty.tokens").touch()
    files_df = list_token_files(spark, str(tmp_path))
    assert values(
        count_tokens(files_df.union(files_df), 9, block_tokens=block_tokens).drop(
            "path"
        )
    ) == [
        (0, 0, 0, True),
        (1, 1, 2, True),
        (2, 4, 0, True),
        (3, 5, 30, True),
        (4, 36, 2, False),
    ]


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.tokens").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="is cut short"):
        count_tokens(list_token_files(spark, str(tmp_path)), 9)


@pytest.mark.parametrize(
    "documents",
    [[], [*EDGE_CASE_DOCUMENTS, (1, "a <|endoftext|> b"), (2, "long text " * 60_000)]],
)
def test_written_file_token_counts_match_tokenizer(spark, tmp_path, documents):
    vocabulary = Vocabulary.load(spark)
    separator = vocabulary.size - 1
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    tokenizer.encode_special_tokens = True
    written_df = write_token_files(
        make_corpus(spark, documents).coalesce(1), vocabulary, separator, str(tmp_path)
    )
    counts_df = count_tokens(list_token_files(spark, str(tmp_path)), separator).join(
        written_df, "ordinal"
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in documents
    ]
    assert Counter(values(counts_df, "doc_id", "n_tokens")) == Counter(expected)
