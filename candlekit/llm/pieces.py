"""Token ids of whole texts from a cache of their pieces.

Byte-level tokenizers split a text into words and signs before they merge bytes, and always
split between a character that isn't white space and a space. So pieces cut at such spaces
can be told apart once, however often they occur, and only words that are new need work.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level tokenizers of this family split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def cut_ids(ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The bytes of ``ids`` (uint32) from each of ``starts`` to the next."""
    raw, places = ids.tobytes(), (4 * starts).tolist()
    return [raw[a:b] for a, b in zip(places, [*places[1:], len(raw)])]


class PieceCache:
    """Encodes texts with ``encode``, a function from words to the ids of each, as the bytes of uint32.

    ``most`` bounds how many words are remembered.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], split: str = SPLIT, most: int = 1_000_000) -> None:
        self.encode, self.split, self.most = encode, regex.compile(split), most
        self.letters_stay = split == SPLIT  # a space and letters are one word, and signs after them another
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words met before those; what isn't met again is dropped

    def _cut(self, text: str) -> list[str]:
        """The words of a text."""
        letters = text.rstrip(punctuation)
        if self.letters_stay and letters[:1] == " " and letters[1:].isalpha():
            return [letters] if letters == text else [letters, text[len(letters) :]]
        return self.split.findall(text)

    def _by_words(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, from those of its words."""
        if len(self.words) > self.most // 2:
            self.words, self.older = {}, self.words
        split = list(map(self._cut, texts))
        new = set(chain.from_iterable(split)).difference(self.words)
        again = {word: self.older[word] for word in new if word in self.older}
        self.words.update(again)
        new = list(new.difference(again))
        self.words.update(zip(new, self.encode(new)))
        get = self.words.__getitem__
        return [get(words[0]) if len(words) == 1 else b"".join(map(get, words)) for words in split]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not texts:
            return []
        # Arrow finds the distinct pieces, so that Python meets each once however often it occurs.
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        starts = cut.offsets.to_numpy()
        distinct = cut.values.dictionary_encode()
        pieces, place = distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy().copy()
        firsts = [pieces[i] for i in place[starts[:-1]]]  # no space stands before these
        place[starts[:-1]] = np.arange(len(pieces), len(pieces) + len(texts))
        spaced = [f" {piece}" for piece in pieces]
        found = self._by_words(spaced + firsts)
        joined = pa.array(found, pa.large_binary()).take(pa.array(place))
        _, ends, ids = joined.buffers()
        ends = np.frombuffer(ends, np.int64)[starts] // 4
        ids = np.frombuffer(ids, np.uint32) if ends[-1] else np.zeros(0, np.uint32)
        out = [ids[a:b] for a, b in zip(ends, ends[1:])]
        # Beside other white space a space may belong to a longer run, so such texts are cut as a whole.
        open_ended = np.array([piece[-1].isspace() for piece in spaced] + [piece[-1:].isspace() for piece in firsts])
        whole = np.flatnonzero(np.logical_or.reduceat(open_ended[place], starts[:-1]))
        for i, own in zip(whole, self._by_words([texts[i] for i in whole])):
            out[i] = np.frombuffer(own, np.uint32)
        return out
