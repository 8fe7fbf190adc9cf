"""Fast tokenizing of whole texts: each distinct piece of text is encoded once.

Byte-level tokenizers first split a text at places that depend only on nearby characters
and then encode each part alone. A text is therefore cut where such a split is certain
(before white space that follows a visible character, and between an ASCII letter and ASCII
punctuation), and the ids of each distinct piece are kept for later texts. Texts that hold
one of the tokenizer's added tokens, and tokenizers that split in another way, are encoded
text by text.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from pitwall.llm.text_arrays import Texts, distinct, hash_spans

#: Pieces remembered by a worker; at about 40 bytes each.
MOST_PIECES = 1_000_000

#: Kinds of bytes: 0 control, 1 white space, 2 letter, 3 punctuation, 4 digit, 5 part of a longer character.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 1
_KIND[65:91] = _KIND[97:123] = 2
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = 3
_KIND[48:58] = 4
_KIND[128:] = 5
#: Whether a text is split between a byte of one kind and the next of another, by 8 * first + second.
_SPLITS = np.zeros(64, bool)
_SPLITS[[8 * 2 + 1, 8 * 3 + 1, 8 * 4 + 1, 8 * 5 + 1, 8 * 2 + 3]] = True
#: First bytes of UTF-8 sequences that may be white space.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes the texts of a slice to one array of ids."""

    def __init__(self, definition: str, most: int = MOST_PIECES):
        self.most = most
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and parts.get("normalizer") is None
            and parts["model"]["type"] == "BPE"
        )
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.hashes = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        count = texts.last - texts.first
        whole = texts.data.tobytes() if self.added else b""
        if not self.by_piece or any(token in whole for token in self.added):
            encoded = [self._encode_whole(texts.text(i)) for i in range(count)]
            return np.concatenate([np.empty(0, np.uint32), *encoded]), np.array([len(x) for x in encoded], np.int64)
        starts = self._cuts(texts.data, texts.bounds)
        ends = np.append(starts[1:], len(texts.data))
        hashes, first, piece = distinct(hash_spans(texts.data, starts, ends))
        at, sizes, ids = self._look_up(texts.data, hashes, starts[first], ends[first])
        at, sizes = at[piece], sizes[piece]
        before = np.concatenate([[0], np.cumsum(sizes)])
        out = ids[np.repeat(at - before[:-1], sizes) + np.arange(before[-1])]
        return out, np.diff(before[np.searchsorted(starts, texts.bounds)])

    def _encode_whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)

    @staticmethod
    def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        kinds = _KIND[data]
        cuts = np.flatnonzero(_SPLITS[kinds[:-1] * np.uint8(8) + kinds[1:]]) + 1
        after_long = np.flatnonzero(data[cuts - 1] > 127)
        at = cuts[after_long]
        unsure = _MAY_BE_SPACE[data[at - 2]] | _MAY_BE_SPACE[data[np.maximum(at - 3, 0)]]
        begins = np.zeros(len(data), bool)
        begins[cuts] = True
        begins[at[unsure]] = False
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def _look_up(self, data, hashes, starts, ends):
        """Place and number of the ids of each piece in an array of ids."""
        known = np.searchsorted(self.hashes, hashes)
        found = np.zeros(len(hashes), bool)
        inside = known < len(self.hashes)
        found[inside] = self.hashes[known[inside]] == hashes[inside]
        new = np.flatnonzero(~found)
        encoded = self._encode_pieces([data[a:b].tobytes() for a, b in zip(starts[new], ends[new])])
        new_sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new_at = len(self.ids) + np.cumsum(new_sizes) - new_sizes
        ids = np.concatenate([self.ids, np.fromiter((i for x in encoded for i in x), np.uint32, int(new_sizes.sum()))])
        at, sizes = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        at[found], sizes[found] = self.at[known[found]], self.sizes[known[found]]
        at[new], sizes[new] = new_at, new_sizes
        if len(self.hashes) + len(new) <= self.most:
            place = known[new]
            self.hashes = np.insert(self.hashes, place, hashes[new])
            self.at, self.sizes = np.insert(self.at, place, new_at), np.insert(self.sizes, place, new_sizes)
            self.ids = ids
        return at, sizes, ids

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece; a piece of letters is one part, so the model takes it as it is."""
        out: list[list[int]] = []
        model, letters, space, others = self.tokenizer.model, self.letters, self.letters[32], []
        for piece in pieces:
            text = piece.decode("utf-8", "replace")
            if (text[1:] if text[0] == " " else text).isalpha():
                spelled = text.replace(" ", space) if text.isascii() else piece.decode("latin-1").translate(letters)
                out.append([t.id for t in model.tokenize(spelled)])
            else:
                others.append((len(out), text))
                out.append([])
        for (i, _), x in zip(others, self.tokenizer.encode_batch_fast([t for _, t in others], add_special_tokens=False)):
            out[i] = x.ids
        return out
