"""Encoding whole texts with a byte-level BPE tokenizer file, fast enough for a corpus.

The tokenizer's split pattern always starts a new piece at a single space between two
visible characters, at a single line break between them, and where letters end before
punctuation. A text can therefore be encoded piece by piece: pieces met before are looked
up, and the new ones of a batch go through the tokenizer together.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the tokenizer or Python sees it: a run of it must stay in one piece.
SPACE = r"[\t-\r\x1c-\x20\x{85}\pZ]"
WIDE_SPACE = rf"{SPACE}{SPACE}|\A{SPACE}|{SPACE}\z"
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
# Letters, punctuation, then perhaps the same on the next line. The apostrophe is left out:
# it may start a contraction such as 's, which the tokenizer splits differently.
MARKS = r"[!-&(-/:-@\[-`{-~]*"
PARTS = rf"\A(?P<a> ?\pL+)(?P<b>{MARKS})(?:(?P<c>\n)(?P<d>\pL+)(?P<e>{MARKS}))?\z"
# Pieces remembered per Python worker. Looking pieces up takes several times the memory that they fill.
MAX_REMEMBERED = 250_000
# Bytes of text encoded at once; working memory is about twelve times that.
SLICE_BYTES = 4_000_000
# Encodings held at once while new pieces are encoded.
ENCODE_SLICE = 20_000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class IdTable:
    """Runs of ids, one for each code, stored end to end."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.flat, self.lengths = flat, lengths
        self.starts = np.cumsum(lengths) - lengths

    def pick(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of these codes end to end, and the length of each."""
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        places = np.repeat((self.starts[codes] - ends + lengths).astype(np.int32), lengths)
        places += np.arange(len(places), dtype=np.int32)
        return self.flat[places], lengths

    def extended(self, flat: np.ndarray, lengths: np.ndarray) -> IdTable:
        return IdTable(np.concatenate([self.flat, flat]), np.concatenate([self.lengths, lengths]))


class TextEncoder:
    """Encodes texts to arrays of ids, two bytes each where the vocabulary fits."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype("<u2" if small else "<u4")
        self.pieces = pa.array([""], pa.string())
        self.ids = IdTable(np.empty(0, self.dtype), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        out, at = [], 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
            out += self._encode(pc.fill_null(texts.slice(at, to - at), "").cast(pa.string()))
            at = to
            # Workers live on through later stages, whose tasks need the memory.
            pa.default_memory_pool().release_unused()
        return out

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        wide = pc.match_substring_regex(texts, WIDE_SPACE)
        order = np.argsort(wide.to_numpy(zero_copy_only=False), kind="stable")
        split = pa.concat_arrays([
            pc.split_pattern(texts.filter(pc.invert(wide)), " "),
            pa.array([WORD_BREAK.split(t) for t in texts.filter(wide).to_pylist()],
                     pa.list_(pa.string()))])
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).copy()
        # A text's first word has no space before it, so it gets a unit of its own.
        firsts = np.cumsum(counts) - counts
        units = pa.concat_arrays([
            pc.binary_join_element_wise("", words.dictionary, " "),
            words.dictionary.take(pa.array(codes[firsts]))])
        codes[firsts] = len(words.dictionary) + np.arange(len(firsts))
        flat, lengths = self._units(units).pick(codes)
        ends = np.cumsum(np.add.reduceat(lengths, firsts))
        out: list = [None] * len(order)
        for place, start, end in zip(order, [0, *ends[:-1]], ends):
            out[place] = flat[start:end]
        return out

    def _units(self, units: pa.Array) -> IdTable:
        """The ids of words that carry the space before them."""
        parts = pc.extract_regex(units, PARTS)
        whole = pc.is_null(parts)
        columns = [pc.if_else(whole, units if name == "a" else "", pc.struct_field(parts, name))
                   for name in "abcde"]
        pieces = pa.concat_arrays(columns).dictionary_encode()
        found = pc.index_in(pieces.dictionary, self.pieces)
        new = pieces.dictionary.filter(pc.is_null(found))
        table = self.ids
        if len(new):
            runs = []
            for at in range(0, len(new), ENCODE_SLICE):
                runs += [x.ids for x in self.tokenizer.encode_batch_fast(
                    new.slice(at, ENCODE_SLICE).to_pylist(), add_special_tokens=False)]
            table = table.extended(np.fromiter(chain.from_iterable(runs), self.dtype),
                                   np.fromiter(map(len, runs), np.int64))
            place = found.to_numpy(zero_copy_only=False).astype(float)
            place[np.isnan(place)] = len(self.pieces) + np.arange(len(new))
            if len(self.pieces) + len(new) <= MAX_REMEMBERED:
                self.pieces, self.ids = pa.concat_arrays([self.pieces, new]), table
        else:
            place = found.to_numpy(zero_copy_only=False)
        by_unit = pieces.indices.to_numpy(zero_copy_only=False).reshape(len(columns), -1).T
        flat, lengths = table.pick(place.astype(np.int64)[by_unit.ravel()])
        return IdTable(flat, lengths.reshape(-1, len(columns)).sum(axis=1))


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker, which serves all of that worker's tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
