"""Token ids of whole texts by a public tokenizer file, with repeated words encoded once.

A byte-level tokenizer first cuts a text into words that carry their leading
space, and merges inside each word alone. Text is therefore cut here at single
spaces and line breaks and before the punctuation that closes a word, each
different piece goes through the tokenizer once while a worker remembers it, and
a text's ids are its pieces' ids joined. A text with any other
white space at a cut (runs of spaces, blank lines, tabs) is encoded whole, and
so is one that spells a special token, or has a NUL character, which marks first
pieces here.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_DTYPE = np.dtype("<u4")

#: Pieces remembered per worker, some 40 bytes each; when there are more, those met only once are forgotten.
REMEMBERED = 300_000

#: Bytes of text that are cut and encoded together.
BYTES_AT_ONCE = 8_000_000

#: Pieces that are encoded as one text.
PIECES_AT_ONCE = 20_000

_ENCODERS: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its memory serves later tasks too."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def crc32(ids: bytes) -> int:
    return zlib.crc32(ids)


def text_slices(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts have some :data:`BYTES_AT_ONCE` together; a longer text is a slice of its own."""
    ends, at = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(at, stop - at)
        at = stop


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; no special tokens are added to a text's own."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.whole = [b"\0", *(t.encode() for t in special)]
        vocabulary = self.tokenizer.get_vocab()
        # Tokens that start with a space or line break, as byte-level vocabularies write these.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] in "\u0120\u010a"]] = True
        # Where no token runs from a letter or digit into punctuation, a word is encoded apart from what closes it.
        self.closes = not any(re.search(r"[A-Za-z0-9][!-/:-@\[-`{-~]", token) for token in vocabulary.keys() - special)
        self.remembered = remembered
        # Pieces, their ids, and whether they were met again.
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.again = np.zeros(0, bool)

    @property
    def pieces(self) -> set[str]:
        """The pieces whose ids are remembered."""
        return set(_strings(self.known))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        # A first piece has no space before it; the mark keeps it apart from the others.
        # No piece is empty, so two spaces stand for a text that isn't cut.
        cut = [b"  " if any(x in t for x in self.whole) else b"\0" + t.replace(b"\n", b" \n") for t in texts]
        joined = self._join(pa.array(cut, pa.large_string()), self._words if self.closes else self._known)
        return [self._whole(text.decode("utf-8")) if ids is None else ids for text, ids in zip(texts, joined.to_pylist())]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_DTYPE).tobytes()

    def _join(self, texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """The ids of texts cut at spaces, of which each different piece is encoded once; null if a piece's are."""
        cut = pc.split_pattern(texts, " ")
        pieces = cut.flatten().dictionary_encode()
        ids = encode(pieces.dictionary).take(pieces.indices)
        ends = cut.offsets.to_numpy()
        missing = np.r_[0, np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))][ends]
        places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[ends]
        known = pa.array(np.diff(missing) == 0)
        return pa.Array.from_buffers(pa.large_binary(), len(cut), [known.buffers()[1], pa.py_buffer(places), ids.buffers()[2]])

    def _words(self, pieces: pa.Array) -> pa.Array:
        """The ids of pieces, with closing punctuation encoded as a first piece of its own."""
        return self._join(pc.replace_substring_regex(pieces, r"([A-Za-z0-9])([[:punct:]]+)$", "\\1 \0\\2"), self._known)

    def _known(self, pieces: pa.Array) -> pa.Array:
        """The ids of different pieces; only those not remembered go through the tokenizer."""
        at = pc.index_in(pieces, self.known)
        new = pieces.filter(at.is_null())
        found = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
        places = np.empty(len(pieces), np.int64)
        places[found] = met = at.drop_null().to_numpy()
        places[np.flatnonzero(at.is_null().to_numpy(zero_copy_only=False))] = len(self.known) + np.arange(len(new))
        new_ids = self._encode(new)
        out = pa.concat_arrays([self.ids, new_ids]).take(pa.array(places))
        self.again[met] = True
        if len(self.known) + len(new) > self.remembered:
            if 2 * np.count_nonzero(self.again) >= self.remembered:
                self.again[:] = False
                self.again[met] = True
            kept = pa.array(self.again)
            self.known, self.ids, self.again = self.known.filter(kept), self.ids.filter(kept), np.zeros(np.count_nonzero(self.again), bool)
        self.known, self.ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.ids, new_ids])
        self.again = np.r_[self.again, np.zeros(len(new), bool)]
        return out

    def _encode(self, pieces: pa.Array) -> pa.Array:
        """The ids of pieces by the tokenizer; null for one that can't be encoded apart from its neighbours."""
        body = pc.replace_substring_regex(pieces, "^[\\x00\n]", "")
        first = pc.starts_with(pieces, "\0").to_numpy(zero_copy_only=False)
        apart = pc.and_(pc.not_equal(body, ""), pc.equal(body, pc.utf8_trim_whitespace(body))).to_numpy(zero_copy_only=False)
        apart |= pc.equal(pieces, "\0").to_numpy(zero_copy_only=False)
        # Pieces that carry their white space in front are encoded as one text, and cut where a token starts with it.
        order, out, alone = [], [], [np.flatnonzero(apart & first)]
        others = np.flatnonzero(apart & ~first)
        for at in range(0, len(others), PIECES_AT_ONCE):
            part = others[at : at + PIECES_AT_ONCE]
            joined = (" " + " ".join(_strings(pieces.take(pa.array(part))))).replace(" \n", "\n")
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=ID_DTYPE)
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(part):
                order.append(part)
                out.append(_cut_ids(ids, np.r_[starts, len(ids)]))
            else:
                alone.append(part)
        if len(part := np.concatenate(alone)):
            texts = [p[1:] if p[0] == "\0" else p if p[0] == "\n" else " " + p for p in _strings(pieces.take(pa.array(part)))]
            found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part))
            order.append(part)
            out.append(_cut_ids(np.array(found.ids, dtype=ID_DTYPE), np.r_[0, np.cumsum(counts)]))
        order.append(np.flatnonzero(~apart))
        out.append(pa.nulls(len(order[-1]), pa.large_binary()))
        return pa.concat_arrays(out).take(pa.array(np.argsort(np.concatenate(order))))


def _strings(pieces: pa.Array) -> list[str]:
    return pieces.to_numpy(zero_copy_only=False).tolist()


def _cut_ids(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ids as bytes, cut at the given places, of which the first is 0."""
    places = (ends * ID_DTYPE.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(places), pa.py_buffer(ids)])
