"""Token ids of whole texts under a public tokenizer that works word by word.

For tokenizers that drop white space and never join text across it, a text's ids are those
of its words in order, so every distinct word is encoded once for the whole corpus.
"""

from __future__ import annotations

from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crease.llm.chunks import encode_chunks


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    """Kept by a worker from task to task."""
    return Tokenizer.from_str(definition)


def words(texts: pa.Array, fold: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has. With ``fold``, A-Z become
    a-z, but for words that may hold a marker such as <|endoftext|>: in capitals that is
    ordinary text to a tokenizer."""
    split = pc.ascii_split_whitespace(texts)
    found = split.flatten()
    if fold:
        marked = pc.match_substring(found, "<|")
        found = pc.if_else(marked, found, pc.ascii_lower(found)) if pc.any(marked).as_py() else pc.ascii_lower(found)
    return found, split.value_lengths().to_numpy(zero_copy_only=False)


def ignores_case(tokenizer: Tokenizer) -> bool:
    """Whether A-Z and a-z are the same to a tokenizer."""
    upper, lower = (tokenizer.encode(" ".join(letters), add_special_tokens=False).ids for letters in (ascii_uppercase, ascii_lowercase))
    return upper == lower


def encode_words(docs: DataFrame, keep: list[str], definition: str, text: str = "text", **options) -> DataFrame:
    """The columns ``keep`` and ``ids``, the whole text's ids under the tokenizer that the
    JSON ``definition`` describes, without special tokens. See ``encode_chunks``."""
    fold = ignores_case(Tokenizer.from_str(definition))

    def segment(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in _tokenizer(definition).encode_batch_fast(chunks, add_special_tokens=False)]

    return encode_chunks(docs, keep, text, lambda texts: words(texts, fold), segment, **options)
