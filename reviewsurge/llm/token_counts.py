"""BPE token counting with a fast path for single-token words.

Before the job starts, each vocabulary string is encoded individually to find those that merge into
a single token. Tasks count any pre-token in this set as one token and run BPE merges only for the
rest. The counts match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reviewsurge.llm.arrays import (
    split_and_dictionary_encode,
    to_byte_buffer,
    lengths_to_offsets,
)
from reviewsurge.llm.documents import WHITESPACE, add_columns, text_or_empty

# Limits for the per-task LRU cache of token counts: number of words, and bytes per word.
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_BYTES = 64

# Every three-part concatenation of these is used to check that a tokenizer supports per-word counts.
PROBE_PARTS = (
    "The",
    "it's",
    "é",
    "42",
    ".",
    ",",
    "?",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
)


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that are verified to encode as exactly one token.

    Vocabulary membership is not enough: a higher-priority merge can split a string differently.
    """
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        token.removesuffix(suffix) for token in vocab if token.endswith(suffix)
    )
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns using a BPE tokenizer loaded from a JSON file.

    No BOS or EOS token is added, and truncation and padding are disabled. A special token that
    appears in the text counts as one token. Null text is treated as empty, duplicate rows get the
    same counts, and empty input gives empty output. The columns in ``keep`` (default: all) are
    retained unless a new column has the same name. Executors do not need access to the file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(tokenizer_json))
    single_tokens = find_single_token_strings(Tokenizer.from_str(tokenizer_json))
    by_word = _TokenCounter(
        tokenizer_json, single_tokens, by_word=True
    ).agrees_with_library()
    args_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_tokens, by_word)
    )
    return add_columns(
        docs,
        text_or_empty(),
        "n_bytes long, n_tokens long",
        lambda: _TokenCounter(*args_bc.value),
        keep,
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or model["dropout"] or not config["pre_tokenizer"]:
        raise ValueError(
            "Counting needs a BPE tokenizer with a pre-tokenizer and without dropout"
        )
    for token in config["added_tokens"]:
        if any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"The added token {token['content']} is not matched literally"
            )


class _TokenCounter:
    """Counts tokens per text, pre-tokenizing each distinct word once if ``by_word`` is set."""

    def __init__(
        self, tokenizer_json: str, whole: frozenset[str], by_word: bool
    ) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._whole, self._by_word = whole, by_word
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._split = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        self._remembered = lru_cache(WORD_CACHE_SIZE)(self._count)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        split_mask = _word_starts(data) if self._by_word else np.zeros(len(data), bool)
        words, word_ids, bounds = split_and_dictionary_encode(data, offsets, split_mask)
        counts = [
            (
                self._remembered(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else self._count(word)
            )
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return np.diff(offsets), np.diff(
            lengths_to_offsets(np.array(counts, np.int64)[word_ids])[bounds]
        )

    def agrees_with_library(self) -> bool:
        """Return whether per-word counting matches the library's counts on the probe texts."""
        probes = [*map("".join, product(PROBE_PARTS, repeat=3)), *self._specials]
        expected = [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in probes
        ]
        return self(pa.array(probes))[1].tolist() == expected

    def _count(self, text: bytes) -> int:
        segments = self._split(text.decode())
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._pre_tokenize(self._normalize(segment)):
                n_tokens += (
                    1 if pre_token in self._whole else len(self._merge(pre_token))
                )
        return n_tokens


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: whitespace after a visible character, or a period or comma after a-z."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    follows_visible = (lag1 > 0x20) & (lag2 != 0xC2) & ((lag3 < 0xE1) | (lag3 > 0xE3))
    is_space = np.isin(data, list(WHITESPACE.encode()))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return is_space & follows_visible | is_punctuation & (lag1 >= ord("a")) & (
        lag1 <= ord("z")
    )
