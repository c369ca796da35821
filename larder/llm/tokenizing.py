"""Encode texts as token ids using a public tokenizer's vocabulary file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from larder.llm.arrays import offsets_of

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that a byte-level vocabulary maps to their own code points; the rest map to code points from 256 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken's regex engine fails on a million consecutive whitespace characters.
_MAX_FAST_PATH_LENGTH = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer ``definition`` and its vocabulary ``size``. It is broadcast so executors do not need the file."""

    definition: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to the byte-level BPE file in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        return cls(
            spark.sparkContext.broadcast(definition),
            Tokenizer.from_str(definition).get_vocab_size(),
        )

    def encode(
        self, texts: pa.Array, end_id: int, read_special: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts.

        Null texts are treated as empty. If ``read_special`` is false, special tokens are encoded as ordinary text.
        """
        encode = _build_encoder(self.definition.value, read_special)
        terminator = np.array([end_id], np.uint32)
        encoded = [
            encode(text.decode(errors="replace"))
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        return np.concatenate(
            [part for ids in encoded for part in (ids, terminator)]
        ), offsets_of([len(ids) + 1 for ids in encoded])


@lru_cache(maxsize=1)
def _build_encoder(definition: str, read_special: bool) -> Callable[[str], np.ndarray]:
    fast_encoder = _to_tiktoken_encoding(json.loads(definition))
    allowed_special = "all" if read_special else set()

    def encode(text: str) -> np.ndarray:
        if fast_encoder and len(text) <= _MAX_FAST_PATH_LENGTH:
            return fast_encoder.encode_to_numpy(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        return np.array(
            _load_hf_tokenizer(definition, read_special)
            .encode(text, add_special_tokens=False)
            .ids,
            np.uint32,
        )

    return encode


@lru_cache(maxsize=1)
def _load_hf_tokenizer(definition: str, read_special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = not read_special
    return tokenizer


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer spec to a tiktoken encoding, or return ``None`` if it is not supported.

    For plain byte-level BPE with ids in merge order, tiktoken produces the same ids five times as fast.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        spec["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    unsupported_options += [
        not token["special"] or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    ]
    if not is_plain_byte_level or any(unsupported_options) or "merges" not in model:
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, start=256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ordinary_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ordinary_tokens.items()
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
