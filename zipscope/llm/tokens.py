"""Fast, exact token ids for Arrow text columns with a public tokenizer file.

Tokenizer files of the byte-pair kind first split a text into words, marks and white space,
and never merge across these. Texts are cut at some of those places, each distinct piece is
encoded once per worker, and the ids of a text are put together by array lookups. Texts that
hold the name of a special token are encoded whole.
"""

from __future__ import annotations

import os
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces that a worker remembers (about 150 bytes each).
_REMEMBERED = 250_000
#: Pieces sent to the tokenizer in one string, and strings sent at once: results take far more memory than texts.
_JOINED, _AT_ONCE = 256, 32


def _bytes_among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SPACE, _LETTER = _bytes_among(" \t\n\v\f\r"), _bytes_among(ascii_letters)
_VISIBLE = _LETTER | _bytes_among("0123456789" + punctuation)
#: An apostrophe may begin a contraction, which is one word of its own.
_MARK = _bytes_among(punctuation.replace("'", ""))


def cut_texts(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Pieces of all texts one after the other, and the number of pieces before each text and after the last.

    Cuts lie before white space that follows something visible, between an ASCII letter and an
    ASCII mark, and after a single line end between visible ASCII characters.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    cut = np.zeros(len(raw) + 1, bool)
    cut[ends] = True
    if len(raw) > 3:
        visible = _VISIBLE[raw]
        solid = visible.copy()
        # Characters beyond ASCII end a word too, unless they could be white space (or share its first bytes).
        lead, second, last = raw[:-2], raw[1:-1], raw[2:]
        wide = (lead >= 0xE1) & (lead <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A) | (second == 0xA0))
        solid[2:] |= (last >= 0x80) & ~wide & ~((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
        cut[1:-1] |= (_SPACE[raw[1:]] & solid[:-1]) | (_MARK[raw[1:]] & _LETTER[raw[:-1]])
        cut[2:-1] |= visible[:-2] & (second == 10) & visible[2:]
    places = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(raw))
    return pieces, np.searchsorted(places, ends)


class PieceEncoder:
    """Encodes text columns with one tokenizer; keeps the ids of pieces it has met."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would only take memory
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        if not special:
            raise ValueError("the tokenizer has no special token to separate pieces with")
        self.separator_id, self.separator = special[0]
        self.specials = [text for _, text in special]
        self.forms = {space: self._form_of(space) for space in ("", " ")}
        self._forget()

    def _form_of(self, space: str) -> tuple[str, bool] | None:
        """What the model gets for a word of ASCII letters after ``space``: a prefix, and whether in lower case."""
        text = f"{space}Ab"
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if self.tokenizer.pre_tokenizer else []
        if len(parts) != 1 or parts[0][0][-2:].lower() != "ab":
            return None
        return parts[0][0][:-2], parts[0][0][-2:] == "ab"

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)  # ends[i + 1]: where the ids of piece i end

    def _remember(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n, used = len(self.known), int(self.ends[len(self.known)])
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while n + len(pieces) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used : used + len(ids)] = ids
        self.ends[n + 1 : n + 1 + len(pieces)] = used + np.cumsum(lengths)
        self.known.update(zip(pieces, range(n, n + len(pieces))))

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words of ASCII letters by the model alone, others many in one string between special tokens."""
        words, lengths, ids, others = [], [], [], []
        model = self.tokenizer.model
        for piece in pieces:
            word = piece.lstrip(" ")
            form = self.forms.get(piece[: len(piece) - len(word)]) if word.isascii() and word.isalpha() else None
            if form is None:
                others.append(piece)
                continue
            found = model.tokenize(form[0] + (word.lower() if form[1] else word))
            words.append(piece)
            lengths.append(len(found))
            ids += [t.id for t in found]
        self._remember(words, np.array(ids, np.uint32), np.array(lengths, np.int64))
        groups = [others[i : i + _JOINED] for i in range(0, len(others), _JOINED)]
        for k in range(0, len(groups), _AT_ONCE):
            some = groups[k : k + _AT_ONCE]
            for group, found in zip(some, self._whole([self.separator.join(g) for g in some])):
                cuts = np.flatnonzero(found == self.separator_id)
                self._remember(group, found[found != self.separator_id], np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column one after the other, and the number of ids of each text.

        Null counts as empty text.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        odd = np.zeros(len(texts), bool)
        for name in self.specials:
            odd |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        pieces, bounds = cut_texts(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        flat = pieces.dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if len(self.known) + len(distinct) > _REMEMBERED:
            self._forget()
        fresh = [p for p in distinct if p not in self.known]
        if fresh:
            self._learn(fresh)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[flat.indices.to_numpy()]
        starts, lengths = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])]
        sizes = np.diff(before[bounds])
        if odd.any():
            each = np.split(ids, np.cumsum(sizes)[:-1])
            for i, whole in zip(np.flatnonzero(odd), self._whole(texts.filter(pa.array(odd)).to_pylist())):
                each[i], sizes[i] = whole, len(whole)
            ids = np.concatenate(each)
        return ids, sizes


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(tokenizer_json)
    return _ENCODERS[key]


def bounded(texts: pa.Array, limit: int = 4 << 20):
    """Cut a text column into (first row, slice) of at most about ``limit`` bytes, whole texts each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes) // limit
    firsts = np.flatnonzero(np.diff(block, prepend=-1)) if len(block) else np.empty(0, np.int64)
    for a, b in zip(firsts, [*firsts[1:], len(texts)]):
        yield int(a), texts.slice(int(a), int(b - a))
