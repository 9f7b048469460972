"""Byte-level BPE on numpy arrays: distinct words are merged together, rank by rank.

Texts are cut into words by comparing the character classes of neighbours, so a
whole slice of texts is cut at once.  Each distinct word is encoded only once:
all new words lie in one ragged array of byte symbols, and every pass applies
to each word its own lowest-ranked pair, until no word has a known pair left.
The ids equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

LETTER, NUMBER, SPACE, OTHER, UNSEEN = range(5)
NO_RANK = np.iinfo(np.int32).max
#: Words whose ids a task remembers between slices.
REMEMBERED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """One byte-level BPE vocabulary file (``tokenizers`` JSON format)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE file")
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.first = np.array([vocab[c] for c in byte_symbols()], np.int32)
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        random = np.random.default_rng(7)
        self.noise = random.integers(1, 2**64, 256, np.uint64)
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(255, random.integers(1, 2**63, dtype=np.uint64) * 2 + 1, np.uint64)))
        self.by_bytes = self._pair_ranks(np.repeat(self.first, 256), np.tile(self.first, 256))
        self.classes = np.full(0x110000, UNSEEN, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _learn_classes(self, chars: np.ndarray) -> None:
        """Ask the library's own splitter for the class of characters not met before."""
        joined = lambda text: len(self.splitter.pre_tokenize_str(text)) == 1
        for c in chars.tolist():
            x = chr(c)
            self.classes[c] = LETTER if joined("a" + x) else NUMBER if joined("1" + x) else OTHER if joined("!" + x) else SPACE

    def _word_starts(self, chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """True where a word begins; ``text_starts`` are the first positions of non-empty texts."""
        n = len(chars)
        kind = self.classes[chars]
        if (kind == UNSEEN).any():
            self._learn_classes(np.unique(chars[kind == UNSEEN]))
            kind = self.classes[chars]
        fresh = np.zeros(n + 4, bool)  # a text begins here, or the array has ended
        fresh[text_starts] = fresh[n:] = True
        starts = fresh[:n].copy()
        starts[1:] |= kind[1:] != kind[:-1]
        before_word = np.flatnonzero((kind == SPACE) & ~fresh[1 : n + 1] & (np.append(kind[1:], SPACE) != SPACE))
        starts[before_word] = True  # of several spaces the last stands alone or leads the next word
        starts[before_word[chars[before_word] == 32] + 1] = False
        quote = np.flatnonzero((chars == 39) & starts & ~fresh[1 : n + 1])
        if len(quote):
            padded = np.append(chars, np.zeros(3, chars.dtype))
            a, b = padded[quote + 1], np.where(fresh[quote + 2], 0, padded[quote + 2])
            is_in = lambda x, letters: np.isin(x, [ord(c) for c in letters])
            two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
            for at, size in ((quote[is_in(a, "stmd")], 2), (quote[two], 3)):
                starts[at + 1] = False
                ends = at + size
                starts[ends[ends < n]] = True
        return starts

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self.first[data]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [], []
        ranks = np.full(len(ids), NO_RANK, np.int32)  # of the pair that begins at each symbol
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.by_bytes[data[inner].astype(np.int64) * 256 + data[inner + 1]]
        while len(ids):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(ranks, begins)
            per_word = np.diff(np.append(begins, len(ids)))
            best = np.repeat(lowest, per_word)
            open_ = best != NO_RANK
            if not open_.all():
                done_ids.append(ids[~open_])
                done_words.append(word[~open_])
                ids, word, ranks, best = ids[open_], word[open_], ranks[open_], best[open_]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.append(True, (np.diff(at) != 1) | (word[at[1:]] != word[at[:-1]])))
            first_of_run = at[np.searchsorted(run, run)]
            at = at[(at - first_of_run) % 2 == 0]  # in "aaaa" the pairs must not overlap
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            changed = moved[at]
            for first in (changed, changed[changed > 0] - 1):
                ranks[first] = NO_RANK
                first = first[first + 1 < len(ids)]
                first = first[word[first] == word[first + 1]]
                ranks[first] = self._pair_ranks(ids[first], ids[first + 1])
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        owner = np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(owner, minlength=len(words))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.width + right
        slot = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[slot] == keys, self.pair_ranks[slot], NO_RANK)

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word of all texts in the table of known words, and each text's word count."""
        joined = "".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        if not joined:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.cumsum(sizes) - sizes
        starts = np.flatnonzero(self._word_starts(chars, begins[sizes > 0]))
        counts = np.diff(np.searchsorted(starts, np.append(begins, len(chars))))
        if joined.isascii():
            cuts = starts
        else:
            width = 1 + (chars > 0x7F).astype(np.uint8) + (chars > 0x7FF) + (chars > 0xFFFF)
            cuts = (np.cumsum(width, dtype=np.int64) - width)[starts]
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        _, example, number = np.unique(self._fingerprints(data, cuts), return_index=True, return_inverse=True)
        ends = np.append(cuts[1:], len(data))
        data = data.tobytes()
        distinct = [data[a:b] for a, b in zip(cuts[example].tolist(), ends[example].tolist(), strict=True)]
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        known = self.words
        new = [w for w in distinct if w not in known]
        if new:
            ids, lengths = self._encode_words(new)
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self.pool = np.concatenate([self.pool, ids])
            self.lengths = np.concatenate([self.lengths, lengths])
        return np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[number], counts

    def _fingerprints(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """A 64-bit number for each word; equal words of a slice are found by it.

        Longer words than there are powers get numbers by their bytes, because
        sums of powers are equal for some of them.
        """
        sizes = np.diff(np.append(cuts, len(data)))
        place = np.minimum(np.arange(len(data)) - np.repeat(cuts, sizes), len(self.powers) - 1)
        sums = np.add.reduceat(self.noise[data] * self.powers[place], cuts)
        sums ^= sums >> np.uint64(31)
        numbers: dict[bytes, int] = {}
        for i in np.flatnonzero(sizes > len(self.powers)).tolist():
            sums[i] = numbers.setdefault(data[cuts[i] : cuts[i] + sizes[i]].tobytes(), len(numbers))
        return sums

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut at special strings; owner of each part, and the special id behind it (-1: none)."""
        if not any(s in t for s in self.special for t in texts):
            return texts, np.arange(len(texts)), np.full(len(texts), -1)
        parts, owners, behind = [], [], []
        for i, text in enumerate(texts):
            while True:
                hits = [(text.find(s), -len(s), s) for s in self.special if s in text]
                at, _, s = min(hits, default=(len(text), 0, ""))
                parts.append(text[:at])
                owners.append(i)
                behind.append(self.special.get(s, -1))
                if not s:
                    break
                text = text[at + len(s) :]
        return parts, np.array(owners), np.array(behind)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        parts, owners, behind = self._segments(texts)
        words, per_part = self._look_up(parts)
        total = np.append(0, np.cumsum(self.lengths[words]))
        ends = np.cumsum(per_part)
        tokens = total[ends] - total[ends - per_part] + (behind >= 0)
        return np.bincount(owners, weights=tokens, minlength=len(texts)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        parts, owners, behind = self._segments(texts)
        words, per_part = self._look_up(parts)
        first = np.cumsum(self.lengths) - self.lengths
        sizes = self.lengths[words]
        ends = np.cumsum(sizes)
        flat = self.pool[np.repeat(first[words] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[np.cumsum(per_part)]
        pieces = np.split(flat, cuts[:-1]) if len(parts) else []
        if len(parts) == len(texts):
            return pieces
        out: list[list[np.ndarray]] = [[] for _ in texts]
        for piece, owner, after in zip(pieces, owners.tolist(), behind.tolist(), strict=True):
            out[owner] += [piece] if after < 0 else [piece, np.array([after], np.int32)]
        return [np.concatenate(x) for x in out]


@lru_cache(maxsize=1)
def load(path: str) -> ByteBpe:
    """The vocabulary of ``path``, read once in each Python process."""
    return ByteBpe(path)
