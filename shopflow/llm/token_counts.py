"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one would give other tokens at their edges, and counts that don't add
up. Here the text is encoded once, its tokens' spans are joined with the sections' spans, and a
token that crosses an edge is given away by a rule:

first   to the section that holds its first byte,
most    to the section that holds most of its bytes, the earlier one if tied,
share   to each section in proportion to the bytes it holds.

Long runs of white space are too much for the tokenizer's splitting, so each is encoded as the one
piece it makes: without its last character, which may begin the next word. By each rule a text's counts add up to its number of tokens. Sections are lines with their line
feed. Null and empty texts have no sections.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("first", "most", "share")
RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A thousand or more characters of white space, as the pattern understands it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding in a file of ranks, and each token's length in bytes."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        size[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), size


@lru_cache(maxsize=2)
def _one_piece(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same tokens for white space that isn't split."""
    return tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})


def encoded(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The text's tokens, whatever white space it has."""
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += encoding.encode_ordinary(text[at : run.start()]) + _one_piece(encoding).encode_ordinary(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def allocate(tokens: np.ndarray, sections: np.ndarray, end: int, rule: str) -> np.ndarray:
    """Tokens per section, given where tokens and sections begin (both from 0, ascending) and the text's end."""
    # Both kinds of edges cut the text into pieces, each of one token and one section.
    pieces = np.union1d(tokens, sections)
    length = np.diff(np.append(pieces, end))
    token, section = np.searchsorted(tokens, pieces, "right") - 1, np.searchsorted(sections, pieces, "right") - 1
    if rule == "share":
        return np.bincount(section, length / np.diff(np.append(tokens, end))[token], len(sections))
    if rule == "most":
        order = np.lexsort((pieces, -length, token))
        token, section = token[order], section[order]
    chosen = np.concatenate([[True], token[1:] != token[:-1]])
    return np.bincount(section[chosen], minlength=len(sections)).astype(float)


def section_tokens(text: Column, rule: str = "first", ranks: str | None = None) -> Column:
    """Array of (section, start, end, n_tokens) for a text column; offsets count code points, ends are exclusive."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    kind = pa.list_(pa.struct([("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.float64())]))

    @F.arrow_udf("array<struct<section:int,start:long,end:long,n_tokens:double>>")
    def counted(texts: pa.Array) -> pa.Array:
        encoding, size = encoder(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
        parts, ends = [], [0]
        for t in texts:
            if value := t.as_py():
                data = np.frombuffer(value.encode(), np.uint8)
                lengths = size[encoded(encoding, value)]
                begins = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1])
                n = allocate(np.cumsum(lengths) - lengths, begins, len(data), rule)
                edge = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.append(begins, len(data))]
                parts.append((np.arange(len(n), dtype=np.int32), edge[:-1], edge[1:], n))
            ends.append(ends[-1] + (len(parts[-1][0]) if value else 0))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * 4
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind.value_type, strict=True)], fields=list(kind.value_type))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return counted(text)


def tokens_by_section(docs: DataFrame, rule: str = "first", ranks: str | None = None) -> DataFrame:
    """doc_id, section, start, end and n_tokens: one row per line of each document."""
    return docs.select("doc_id", F.explode(section_tokens(F.col("text"), rule, ranks)).alias("s")).select("doc_id", "s.*")
