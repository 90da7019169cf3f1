"""Finding benchmark passages in documents, also with some characters changed.

Benchmark items are cut into overlapping windows, long ones for items copied with edits and short
ones for excerpts: an unchanged excerpt of `WINDOW` * 3 / 4 bytes holds a whole short window. A window of n bytes with at most e edits keeps
at least n - Q + 1 - Q * e of its Q-byte grams (the q-gram lemma), and all of them lie within e
neighbouring diagonals: differences between the gram's place in the document and in the window.
Shared grams are therefore counted in overlapping bands of diagonals. Bands that reach the bound
are aligned, within the band, and reported if e edits do suffice.

Texts are compared as UTF-8 with A-Z lower-cased and white space made single spaces. Tasks get the
benchmark's texts and test their documents against one block of about `BLOCK_BYTES` after another,
so they never hold more than one block's index, which takes some 85 times its text.

Null and empty texts match nothing, nor do items of under `Q` bytes; items of under 32 bytes may be
allowed one edit less than the others' share. Repeated rows are searched each for itself. Texts may be of any length.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
WINDOW = 160
MAX_EDITS = 0.10
BLOCK_BYTES = 1_000_000
# Bytes of documents whose grams are looked up at once.
SLICE_BYTES = 2_000_000
# Pairs of window and text aligned together.
ALIGNED = 2048
MATCHES = "array<struct<item_id:long,n_windows:int,edits:int>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_NO_BYTE = np.uint8(255)  # never part of UTF-8, so it matches nothing


def normal(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split())


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number each."""
    return np.ndarray((max(len(data) - Q + 1, 0),), "<u8", data, strides=(1,))


@dataclass
class Index:
    """A block of the benchmark: its windows and where each of their grams stands."""

    windows: list[bytes]
    items: list[int | None]
    size: np.ndarray
    edits: np.ndarray
    least: np.ndarray  # shared grams that a match cannot go below
    gram: np.ndarray  # sorted; with its window and offset beside
    window: np.ndarray
    offset: np.ndarray
    known: np.ndarray  # whether a hash value belongs to some gram

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]]) -> Index:
        windows, owner = [], []
        for item, text in items:
            whole = normal(text)
            for width in (WINDOW, WINDOW // 2) if len(whole) >= WINDOW * 3 // 4 else (WINDOW,):
                starts = {*range(0, max(len(whole) - width, 0), width // 2), max(len(whole) - width, 0)}
                if len(whole) >= Q:
                    windows += [whole[s : s + width] for s in sorted(starts)]
                    owner += [item] * len(starts)
        size = np.array([len(w) for w in windows], np.int64)
        edits = np.minimum((size * MAX_EDITS).astype(np.int64), (size - Q) // Q)
        each = [grams(np.frombuffer(w, np.uint8)) for w in windows]
        gram = np.concatenate([*each, np.empty(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        window = np.repeat(np.arange(len(windows)), size - Q + 1) if windows else np.empty(0, np.int64)
        offset = np.concatenate([*map(np.arange, map(len, each)), np.empty(0, np.int64)]).astype(np.int64)
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[_hash(gram)] = True
        return cls(windows, owner, size, edits, size - Q + 1 - Q * edits, gram[order], window[order], offset[order], known)


def _hash(gram: np.ndarray) -> np.ndarray:
    return (gram * _MIX) >> np.uint64(64 - _FILTER_BITS)


def edits_in_band(windows: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each column of `windows` into a part of the same column of `texts`.

    Only alignments within the band are tried: a window's byte i meets the text's bytes from i on,
    as many as the text is longer than the window, and one more.
    """
    width = len(texts) - len(windows) + 1
    steps = np.arange(width, dtype=np.int16)[:, None]
    row = np.zeros((width, windows.shape[1]), np.int16)  # a match may begin anywhere
    for i, byte in enumerate(windows):
        kept = row + (texts[i : i + width] != byte)
        np.minimum(kept[:-1], row[1:] + 1, out=kept[:-1])
        row = np.minimum.accumulate(kept - steps, axis=0) + steps
    return row.min(axis=0)


def _candidates(index: Index, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows, and first diagonals of bands, wherever a band shares enough grams with the window."""
    gram = grams(data)
    at = np.flatnonzero(index.known[_hash(gram)])
    first, last = np.searchsorted(index.gram, gram[at], "left"), np.searchsorted(index.gram, gram[at], "right")
    at, first, last = (x[last > first] for x in (at, first, last))
    # Only places with enough shared grams within a window's reach, before and after together, can be part of a match.
    reach, least = WINDOW + int(index.edits.max()), int(index.least.min())
    after, before = np.searchsorted(at, at + reach), np.searchsorted(at, at - reach)
    dense = after - before >= least
    at, first, last = at[dense], first[dense], last[dense]
    times = last - first
    entry = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]) if len(times) else first, times) + np.arange(times.sum())
    window = index.window[entry]
    diagonal = np.repeat(at, times) - index.offset[entry] + WINDOW
    step = index.edits[window] + 1
    band = diagonal // step
    # A band is two steps wide, so that any `step` neighbouring diagonals lie in one.
    key = np.concatenate([window << 32 | band, window << 32 | np.maximum(band - 1, 0)])
    found, count = np.unique(key, return_counts=True)
    enough = found[count >= index.least[found >> 32]]
    window = enough >> 32
    return window, (enough & 0xFFFFFFFF) * (index.edits[window] + 1) - WINDOW


def _search(index: Index, texts: list[bytes]) -> list[dict[int, list[int]]]:
    """For each text: the edits of each matched window, by item."""
    found: list[dict[int, dict[int, int]]] = [defaultdict(dict) for _ in texts]
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    window, diagonal = _candidates(index, data)
    size, width = index.size[window], 2 * (index.edits[window] + 1)
    # A band may touch more than one short text.
    first = np.maximum(np.searchsorted(begins, diagonal, "right") - 1, 0)
    last = np.minimum(np.searchsorted(begins, diagonal + size + width - 1, "left"), len(texts))
    of = np.repeat(np.arange(len(window)), last - first)
    text = np.arange(len(of)) - np.repeat(np.cumsum(last - first) - last, last - first)
    for n in np.unique(size[of]):
        same = np.flatnonzero(size[of] == n)
        for at in np.array_split(same, 1 + len(same) // ALIGNED):
            w, k = window[of[at]], text[at]
            place = diagonal[of[at]] + np.arange(n + width[of[at[0]]] - 1)[:, None]
            own = (place >= begins[k]) & (place < begins[k + 1] - 1)
            part = np.where(own, data[np.clip(place, 0, len(data) - 1)], _NO_BYTE)
            whole = np.frombuffer(b"".join(index.windows[x] for x in w), np.uint8).reshape(len(w), n).T
            edits = edits_in_band(whole, part)
            for x, y, e in zip(*(v[edits <= index.edits[w]].tolist() for v in (w, k, edits)), strict=True):
                by_window = found[y][index.items[x]]
                by_window[x] = min(e, by_window.get(x, e))
    return [{item: list(w.values()) for item, w in by_item.items()} for by_item in found]


Items = list[tuple[int | None, str | None]]


def passages(text: Column, blocks: list[Items]) -> Column:
    """For a text column, the benchmark items found in it: item_id, windows matched and their fewest edits."""
    held: dict[int, Index] = {}

    def index(k: int) -> Index:
        if k not in held:
            held.clear()
            held[k] = Index.of(blocks[k])
        return held[k]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("n_windows", pa.int32()), ("edits", pa.int32())]))

    @F.arrow_udf(MATCHES)
    def matched(column: pa.Array) -> pa.Array:
        texts = [normal(t.as_py()) for t in column]
        # Slices of the texts that are searched at once.
        number = np.cumsum([len(t) for t in texts]) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
        found: list[dict[int, list[int]]] = [defaultdict(list) for _ in texts]
        for k in range(len(blocks)):
            for a, b in zip(cuts, cuts[1:], strict=False):
                if index(k).windows and a < b:
                    for own, more in zip(found[a:b], _search(index(k), texts[a:b]), strict=True):
                        for item, edits in more.items():
                            own[item] += edits
        rows = ([{"item_id": i, "n_windows": len(w), "edits": min(w)} for i, w in x.items()] for x in found)
        return pa.array(rows, kind)

    return matched(text)


def in_blocks(benchmark: DataFrame) -> list[Items]:
    """The benchmark (item_id, text) in blocks of about `BLOCK_BYTES` of text."""
    blocks: list[Items] = [[]]
    size = 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        if size > BLOCK_BYTES:
            blocks.append([])
            size = 0
        blocks[-1].append((item, text))
        size += len(text or "")
    return blocks


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, n_windows and edits for each benchmark item found in a document."""
    found = passages(F.col("text"), in_blocks(benchmark))
    return docs.select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.where(F.size(passages(F.col("text"), in_blocks(benchmark))) == 0)
