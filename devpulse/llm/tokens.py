"""Token ids of whole texts, encoded by the ``tokenizers`` library one distinct piece at a time.

A pre-tokenizer that splits at white space never joins what stands on both
sides of a space or a line break that follows another character, nor a letter
with the punctuation behind it. So texts are cut there, and each distinct piece
is encoded once per worker. This holds for vocabularies with byte-level or
word-end pre-tokenizers; a text with one of the vocabulary's special strings is
encoded in one go.

Pieces are told apart by 64-bit hashes, and all steps but the encoding itself
are array operations over millions of characters.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from .word_hashes import slice_hashes

END_ID = 2
_RUN_CHARS = 1_000_000
_PIECES_PER_LINE = 64
_TEXTS_PER_CALL = 256
_BYTES = np.arange(256)
_SOLID = (_BYTES > 32) & (_BYTES < 127)
_LETTER = np.isin(_BYTES, np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_ENDING = np.isin(_BYTES, np.frombuffer(b".,;:!?#%$&*|", np.uint8))


def tokenizer_text(path: str) -> str:
    """The contents of a tokenizer file, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_small_batches(batches, rows: int = 1000):
    """The same rows in batches of at most ``rows``, so that few texts and ids are held at a time."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def _behind(flags: np.ndarray, by: int = 1) -> np.ndarray:
    """For each place, the flag ``by`` places before it."""
    moved = np.zeros(len(flags), bool)
    moved[by:] = flags[:-by]
    return moved


def _cuts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where UTF-8 text may be cut, and which bytes belong to letters up to U+00FF."""
    latin = data == 0xC3
    second = _behind(latin) & (data != 0x97) & (data != 0xB7)
    letter = _LETTER[data] | second
    letter[:-1] |= second[1:]
    # White space beyond ASCII has two bytes from C2 or three from E1, E2 or E3 on.
    solid = _SOLID[data] | (data >= 0x80) & ~_behind(data == 0xC2) & ~_behind((data >= 0xE1) & (data <= 0xE3), 2)
    after_solid, line = _behind(solid), data == 10
    cuts = (line | (data == 32)) & after_solid
    cuts |= _ENDING[data] & _behind(letter)
    cuts |= _behind(line & after_solid) & (_SOLID[data] | latin)
    return cuts, letter


class WordEncoder:
    """Encodes texts to little-endian ids of 2 or 4 bytes each.

    It remembers about ``most_pieces`` pieces; past that it keeps those that
    came up again since it last forgot some.
    """

    def __init__(self, tokenizer: str, width: int = 4, most_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._type = np.dtype(f"<u{width}")
        self._most_pieces = most_pieces
        # Known pieces by ascending hash: where their ids start in ``_ids``, how many there are, how often they came up.
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, self._type)
        self._first, self._size, self._uses = (np.empty(0, np.int64) for _ in range(3))
        # One token of each word carries the vocabulary's word mark: the first in byte-level ones, else the last.
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._marks_end = bool(suffix)
        vocabulary = self._tokenizer.get_vocab()
        self._marked = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._marked[[i for t, i in vocabulary.items() if (t.endswith(suffix) if suffix else t[0] == "Ġ")]] = True

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each has."""
        parts, sizes = [np.empty(0, self._type)], []
        for k in range(0, len(texts), _TEXTS_PER_CALL):  # the library's results are many times larger than the ids
            found = [x.ids for x in self._tokenizer.encode_batch_fast(texts[k:k + _TEXTS_PER_CALL], add_special_tokens=False)]
            parts.append(np.fromiter(chain.from_iterable(found), self._type))
            sizes += map(len, found)
        return np.concatenate(parts), np.array(sizes, np.int64)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that are a space and letters, encoded many to a line."""
        ids, _ = self._encode([b"".join(words[k:k + _PIECES_PER_LINE]).decode() for k in range(0, len(words), _PIECES_PER_LINE)])
        marks = np.flatnonzero(self._marked[ids])
        if len(marks) != len(words):  # a vocabulary without such marks
            return self._encode([w.decode() for w in words])
        return ids, np.diff(marks, prepend=-1) if self._marks_end else np.diff(marks, append=len(ids))

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], is_word: np.ndarray) -> None:
        """Add new pieces to the known ones."""
        order = np.concatenate([np.flatnonzero(is_word), np.flatnonzero(~is_word)])
        n = int(is_word.sum())
        words, word_sizes = self._encode_words([pieces[k] for k in order[:n]])
        others, other_sizes = self._encode([pieces[k].decode() for k in order[n:]])
        size = np.concatenate([word_sizes, other_sizes])
        first = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, words, others])
        self._keep(np.concatenate([self._hashes, hashes[order]]), np.concatenate([self._first, first]),
                   np.concatenate([self._size, size]), np.concatenate([self._uses, np.zeros(len(order), np.int64)]))

    def _keep(self, hashes, first, size, uses) -> None:
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._first, self._size, self._uses = hashes[order], first[order], size[order], uses[order]

    def _forget(self) -> None:
        kept = self._uses > 1
        size = self._size[kept]
        self._ids = self._ids_at(self._first[kept], size)
        self._keep(self._hashes[kept], np.cumsum(size) - size, size, np.zeros(len(size), np.int64))

    def _ids_at(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        stops = np.cumsum(size)
        return self._ids[np.repeat(first - stops + size, size) + np.arange(stops[-1] if len(stops) else 0)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes; works through about a million characters at a time."""
        found, run, size = [], [], 0
        for text in texts:
            run.append(text)
            size += len(text)
            if size > _RUN_CHARS:
                found += self._encode_run(run)
                run, size = [], 0
        return found + self._encode_run(run)

    def _encode_run(self, texts: list[str]) -> list[bytes]:
        whole = [any(s in text for s in self._special) for text in texts]
        parts = [b"" if apart else text.encode() for text, apart in zip(texts, whole)]
        data = b"".join(parts)
        text_stops = np.cumsum([len(p) for p in parts])
        if data:
            codes = np.frombuffer(data, np.uint8)
            cuts, letter = _cuts(codes)
            cuts[0] = True
            cuts[text_stops[text_stops < len(data)]] = True
            starts = np.flatnonzero(cuts)
            ids, stops = self._encode_pieces(data, codes, letter, starts, np.append(starts[1:], len(data)))
            text_stops = np.append(0, stops)[np.searchsorted(starts, text_stops)]
            data = ids.tobytes()
        ends = (text_stops * self._type.itemsize).tolist()
        return [self._encode([text])[0].tobytes() if apart else data[a:b]
                for text, apart, a, b in zip(texts, whole, [0, *ends], ends)]

    def _encode_pieces(self, data: bytes, codes: np.ndarray, letter: np.ndarray, starts: np.ndarray,
                       stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and their number up to the end of each piece."""
        hashes, example, piece = np.unique(slice_hashes(codes, starts, stops), return_index=True, return_inverse=True)
        if len(self._hashes) > self._most_pieces:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self._hashes, assume_unique=True))
        if len(new):
            a, b = starts[example[new]], stops[example[new]]
            letters = np.append(0, np.cumsum(letter))
            is_word = (codes[a] == 32) & (b - a > 1) & (letters[b] - letters[a] == b - a - 1)
            self._learn(hashes[new], [data[i:j] for i, j in zip(a.tolist(), b.tolist())], is_word)
        known = np.searchsorted(self._hashes, hashes)
        self._uses[known] += 1
        size = self._size[known][piece]
        return self._ids_at(self._first[known][piece], size), np.cumsum(size)


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str, width: int = 4) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(tokenizer, width)
