"""Words of whole texts as columns of numbers, for use inside tasks.

Texts repeat their words a lot, so work on words (hashing, tokenising,
weighing) is done once for each different word of a slice of rows.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """Different words, and for each word of the texts its number among them and its row."""

    distinct: pa.Array
    code: np.ndarray
    row: np.ndarray


def release_memory() -> None:
    """Give freed memory back. A worker lives on after its task, and would hold on to what its largest slice took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches in slices of about ``size`` bytes of text, with the text column; null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            past = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, past + size, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop
    release_memory()


def words_of(texts: pa.Array) -> Words:
    """Words between ASCII white space, in order."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    coded = flat.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    if empty >= 0:
        keep = code != empty
        code, row = code[keep], row[keep]
    return Words(distinct, code, row)


def starts_of(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin in ``row``, and their number at the end."""
    return np.searchsorted(row, np.arange(rows + 1))


def gather(values: np.ndarray, starts: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``values[starts[c]:starts[c + 1]]`` of all codes one after the other, and their lengths."""
    lengths = (starts[1:] - starts[:-1])[code]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts[code] - (ends - lengths), lengths)
    return values[np.arange(total) + shift], lengths


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time from the column's own memory."""
    words = words.cast(pa.large_string())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.append(np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    start, left = ends[:-1].copy(), np.diff(ends)
    out = left.astype(np.uint64)
    live = np.flatnonzero((left > 0) & (left <= 64))
    while len(live):
        part = eight[start[live]] & (np.uint64(2 ** 64 - 1) >> (8 * np.maximum(8 - left[live], 0)).astype(np.uint64))
        out[live] = mix(out[live] + part)
        start[live] += 8
        left[live] -= 8
        live = live[left[live] > 0]
    for k in np.flatnonzero(left > 64).tolist():
        out[k] = xxhash.xxh64_intdigest(data[ends[k]:ends[k + 1]])
    return out


def stops_apart(texts: pa.Array) -> pa.Array:
    """The texts with a space before each full stop or comma that ends a word after a letter from a to z."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    at = np.flatnonzero((data == 46) | (data == 44))
    after = np.append(data, np.uint8(32))[at + 1]
    closes = (after == 32) | ((after > 8) & (after < 14)) | np.isin(at + 1, ends)
    before = data[at - 1]
    at = at[closes & (before > 96) & (before < 123) & ~np.isin(at, ends)]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends + np.searchsorted(at, ends)),
                                            pa.py_buffer(np.insert(data, at, np.uint8(32))))


class WordTokens:
    """Token ids of whole texts, tokenising each different word once.

    For tokenizers that ignore case and split texts at white space and drop
    it, so that a word has the same ids wherever it stands, as has a full stop
    or comma behind it. Words are known by 64-bit hashes, so each takes about 30
    bytes. Beyond ``KEPT`` of them, all are forgotten.
    """

    KEPT = 3_000_000
    JOINED = 1000
    PLAIN = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+$"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.values = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, new: pa.Array, hashes: np.ndarray) -> None:
        """Tokenise new words: plain ones many at a time, as each ends with the only token that closes a word.

        Plain words are of Latin letters that stay letters in lower case, so nothing splits them.
        """
        latin = pc.match_substring_regex(new, self.PLAIN)
        is_plain = latin.to_numpy(zero_copy_only=False)
        plain, other = new.filter(latin), new.filter(pc.invert(latin)).to_pylist()
        parts = np.minimum(np.arange(0, len(plain) + self.JOINED, self.JOINED), len(plain)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(parts), plain), pa.scalar(" ", plain.type)).to_pylist()
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(joined + other, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(coded), np.uint32)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        first = int(lengths[:len(joined)].sum())
        ends = np.concatenate([np.flatnonzero(self.closes[ids[:first]]) + 1, first + np.cumsum(lengths[len(joined):])])
        place = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(new), dtype=np.int32)
        hashes = np.concatenate([hashes[is_plain], hashes[~is_plain]])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.place = np.insert(self.hashes, at, hashes[order]), np.insert(self.place, at, place[order])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.values = np.concatenate([self.values, ids])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (and the last one's end)."""
        plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = words_of(stops_apart(plain))
        hashes = word_hashes(words.distinct)
        if len(self.hashes) > self.KEPT:
            self._forget()
        # Sorted lookups stay in the processor's cache.
        order = np.argsort(hashes)
        at = np.empty_like(order)
        at[order] = np.searchsorted(self.hashes, hashes[order])
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            self._learn(words.distinct.filter(pa.array(new)), hashes[new])
            at[order] = np.searchsorted(self.hashes, hashes[order])
        ids, lengths = gather(self.values, self.starts, self.place[at][words.code])
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return ids, ends[starts_of(words.row, len(texts))]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer with its words for each Python worker."""
    return WordTokens(path)
