"""Token ids of whole text columns, each distinct word encoded once for each worker process."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rowcall.llm.text import SPACES, Words, byte_values, process_cache, span_hashes, word_blocks

#: Slots of the table of known words; at half of them it starts anew.
TABLE_SLOTS = 1 << 21
PROBES = 6


_BYTE_KINDS = np.array([1 if b >= 0x80 or chr(b).isalpha() else 0 if b in SPACES else 2 for b in range(256)], np.uint8)


class WordTable:
    """Ids of known words in flat arrays, found by the words' 64-bit hashes."""

    def __init__(self):
        self.keys = np.zeros(TABLE_SLOTS, np.uint64)
        self.starts = np.zeros(TABLE_SLOTS, np.int32)
        self.lengths = np.zeros(TABLE_SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = self.words = 0

    @staticmethod
    def _slot(hashes: np.ndarray, probe: int) -> np.ndarray:
        return ((hashes >> np.uint64(7 * probe)) % np.uint64(TABLE_SLOTS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, or -1."""
        found = self._slot(hashes, 0)
        open_ = np.flatnonzero(self.keys[found] != hashes)
        for probe in range(1, PROBES):
            slots = self._slot(hashes[open_], probe)
            found[open_] = slots
            open_ = open_[self.keys[slots] != hashes[open_]]
        found[open_] = -1
        return found

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Store distinct words, whose ids follow one another in ``ids``; those without a free slot stay out."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)))
        self.ids[self.used : self.used + len(ids)] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        open_ = np.arange(len(hashes))
        for probe in range(PROBES):
            slots = self._slot(hashes[open_], probe)
            free = np.flatnonzero(self.keys[slots] == 0)
            taken, first = np.unique(slots[free], return_index=True)
            placed = open_[free[first]]
            self.keys[taken], self.starts[taken], self.lengths[taken] = hashes[placed], starts[placed], lengths[placed]
            self.words += len(placed)
            open_ = np.setdiff1d(open_, placed, assume_unique=True)


def _units(block: Words) -> tuple[Words, np.ndarray]:
    """Words parted where letters meet digits or signs, and whether each part has letters only.

    A word with an apostrophe or with a sign beyond ASCII stays whole: these may
    join with what is beside them.
    """
    data = block.data
    nexts = np.append(data[1:], 0)
    kind = _BYTE_KINDS[data]  # 0 for white space, 1 for letters, 2 for others
    letter = kind == 1
    joins = (data == ord("'")) | (data == 0xC2) | (data == 0xC3) & ((nexts == 0x97) | (nexts == 0xB7))
    seen = np.zeros(len(data) + 1, np.int32)
    np.cumsum(joins, out=seen[1:])
    whole = seen[block.ends] > seen[block.starts]
    turns = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1  # from a letter to another sign or back
    of = np.searchsorted(block.starts, turns, "right") - 1
    inside = (of >= 0) & (turns > block.starts[of]) & (turns < block.ends[of]) & ~whole[of] if len(block.starts) else np.zeros(0, bool)
    turns = turns[inside]
    starts, ends = np.sort(np.concatenate((block.starts, turns)), kind="stable"), np.sort(np.concatenate((block.ends, turns)), kind="stable")
    edges = np.append(block.starts, len(data))[block.bounds]
    hashes = span_hashes(byte_values(True)[data], starts, ends)
    plain = letter[starts] & (seen[ends] == seen[starts])
    return Words(block.first, np.searchsorted(starts, edges), hashes, starts, ends, data), plain


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens.

    A tokenizer that ignores case and white space gives a text the ids of its
    words in turn, so known words are looked up.  Texts with characters beyond
    the Latin alphabets, or that may name a special token, are encoded whole,
    as are all texts of other tokenizers.
    """

    def __init__(self, specification: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(specification)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.separator = special[0] if special else None
        parts = [i for w in ("ab,", "cd", "e5", "ab") for i in self._whole(w).tolist()]
        self.by_word = self._whole("Ab, cD  e5\nab").tolist() == parts and all(s.startswith("<|") for s in special) and bool(special)
        self.table = WordTable()
        if self.by_word:
            #: The same merges for words of lower-case letters alone, which it takes apart at spaces.
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)])
            self.stop = self.tokenizer.token_to_id(self.separator)
            names = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(names.values()) + 1, bool)
            self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
            self.by_word = self.letters.encode("ab cd").ids == self._whole("ab cd").tolist() and self.ends_word[self._whole("ab")[-1]]
        #: Bytes that only occur in controls and in characters from U+0250 on.
        self.odd = np.zeros(256, bool)
        self.odd[[*range(9), *range(14, 32), *range(0xC9, 256)]] = True

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, block: Words, units: np.ndarray, letters: np.ndarray, lot: int = 500) -> None:
        """Encode these parts of words and store their ids."""
        if self.table.words + len(units) > TABLE_SLOTS // 2:
            self.table = WordTable()
        data = block.data.tobytes()
        for encoder, separator, chosen in ((self.letters, " ", units[letters]), (self.tokenizer, self.separator, units[~letters])):
            texts = [data[a:b].decode() for a, b in zip(block.starts[chosen].tolist(), block.ends[chosen].tolist(), strict=True)]
            lots = [separator.join(texts[a : a + lot]).lower() for a in range(0, len(texts), lot)]
            found = [np.array(e.ids, np.uint32) for e in encoder.encode_batch_fast(lots, add_special_tokens=False)]
            if not found:
                continue
            if encoder is self.letters:
                ids = np.concatenate(found)
                ends = np.flatnonzero(self.ends_word[ids]) + 1
            else:  # the separator is a token of its own, so it parts the ids
                ids = np.concatenate([np.append(f, self.stop) for f in found])
                stops = np.flatnonzero(ids == self.stop)
                ends = stops - np.arange(len(stops))
                ids = ids[ids != self.stop]
            self.table.add(block.hashes[chosen], ids, np.diff(ends, prepend=0))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; none for a null."""
        if not self.by_word:
            yield from (self._whole(t or "") for t in texts.to_pylist())
            return
        for words in word_blocks(texts, hashed=False):
            block, letters = _units(words)
            whole = self._beyond_words(block)
            slots = self.table.find(block.hashes)
            if (slots < 0).any():
                plain = ~np.repeat(whole, np.diff(block.bounds))
                for _ in range(2):  # the table may start anew at first, and then lacks the block's known words
                    table, missing = self.table, np.flatnonzero((slots < 0) & plain)
                    new = missing[np.unique(block.hashes[missing], return_index=True)[1]]
                    self._learn(block, new, letters[new])
                    if self.table is table:
                        slots[missing] = table.find(block.hashes[missing])
                        break
                    slots = self.table.find(block.hashes)
                counts = np.concatenate(([0], np.cumsum(slots < 0)))
                whole |= counts[block.bounds[1:]] > counts[block.bounds[:-1]]
            lengths = np.where(slots < 0, 0, self.table.lengths[slots])
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.table.starts[slots] - (ends - lengths), lengths)
            ids, edges = self.table.ids[places], np.concatenate(([0], ends))[block.bounds]
            for i in range(len(block)):
                yield self._whole(texts[block.first + i].as_py()) if whole[i] else ids[edges[i] : edges[i + 1]]

    def _beyond_words(self, block: Words) -> np.ndarray:
        """Whether each text holds characters that must be seen in their place, such as U+0130, whose lower case is two."""
        data, nexts = block.data, np.append(block.data[1:], 0)
        at = np.flatnonzero(self.odd[data] | (data == 0xC2) & ((nexts == 0x85) | (nexts == 0xA0)) | (data == 0xC4) & (nexts == 0xB0) | (data == ord("<")) & (nexts == ord("|")))
        found = np.zeros(len(block), bool)
        found[np.searchsorted(np.append(block.starts, len(data))[block.bounds[1:]], at, "right")] = True
        return found


def text_encoder(specification: str) -> TextEncoder:
    """This process's encoder for a tokenizer file's content."""
    known = process_cache("encoders")
    if specification not in known:
        known[specification] = TextEncoder(specification)
    return known[specification]
