"""Token ids of whole texts from a tokenizer file, fast for texts that repeat their words.

Both byte-level and word-end vocabularies start a new piece at a space that
stands alone between other characters, whatever surrounds it.  So a text is the
sequence of its space-led words, and the tokenizers library has to encode each
distinct word once only.  Most words are runs of Latin letters with marks or
line ends between them; each run is a piece of its own to the tokenizer, so texts
are cut around the marks too, and the model encodes new runs directly.  Other new
words go through the whole tokenizer, many at a time, with a control character
between them.  Texts with a space that no word follows are encoded as a whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

#: With more words than this, a worker forgets those that have not come up again.
KEPT_WORDS = 600_000
#: Characters of text that are encoded at a time.
BATCH_CHARS = 4_000_000
BETWEEN = " \1"
#: Letters that stay one character when composed, in upper and in lower case.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
LETTER_RUN = re.compile(f" ?[{LETTERS}]+")
#: A space that no word follows; it may belong to a longer run of white space.
LONE_SPACE = r" (?:[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\z)"
#: What a byte of UTF-8 text is; letters with accents take two bytes and are found by the first.
OTHER, LETTER, MARK, LINE, SPACE, END = range(6)
KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in ((LETTER, string.ascii_letters), (MARK, ".,"), (LINE, "\n"), (SPACE, " ")):
    KINDS[list(_bytes.encode())] = _kind
#: What may follow what in a word that is letters with marks and line ends between them.
FOLLOWS = np.zeros((6, 6), bool)
FOLLOWS[[SPACE, LETTER, LETTER, LETTER, LETTER, MARK, MARK, LINE], [LETTER, LETTER, MARK, LINE, END, LINE, END, LETTER]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def definition(name: str, folder: str | None = None) -> str:
    with open(tokenizer_path(name, folder), encoding="utf-8") as file:
        return file.read()


def encoder(definition: Broadcast) -> Encoder:
    """The encoder for a broadcast tokenizer definition.

    A worker process keeps its copy of a broadcast value between tasks, and the encoder
    with it, so later tasks find the words that earlier ones met.
    """
    if not hasattr(definition, "encoder"):
        definition.encoder = Encoder(definition.value)
    return definition.encoder


class Encoder:
    """Encodes texts to little-endian 32-bit ids, each text followed by ``end``.  NULL counts as empty."""

    def __init__(self, definition: str, end: int = 0):
        # A task has one core; more threads would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.end = np.uint32(end).tobytes()
        self.known: dict[str, bytes] = {}
        self.repeated: set[str] = set()
        self.pieces = self._letter_pieces()

    def _piece(self, text: str) -> str | None:
        """What the model is given for a text, if that is one piece."""
        tokenizer = self.tokenizer
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text) if tokenizer.pre_tokenizer else []
        return pieces[0][0] if len(pieces) == 1 else None

    def _letter_pieces(self) -> dict[int, str] | None:
        """How the tokenizer spells a space before letters and each letter, if it takes runs of letters as pieces."""
        letters = [c for c in map(chr, range(256)) if re.fullmatch(f"[{LETTERS}]", c)]
        spelled = [self._piece(c) for c in letters]
        led = self._piece(" a")
        if None in spelled or led is None or self._piece("".join(letters)) != "".join(spelled) or self._piece("a.") or self._piece("a\nb"):
            return None
        return dict(zip(map(ord, letters), spelled, strict=True)) | {ord(" "): led.removesuffix(self._piece("a"))}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: set[str]) -> dict[str, bytes]:
        runs = list(filter(LETTER_RUN.fullmatch, words)) if self.pieces else []
        out = self._joined(list(words.difference(runs)))
        if runs:
            model = self.tokenizer.model
            pieces = "\0".join(runs).translate(self.pieces).split("\0")
            out.update(zip(runs, [array("I", [t.id for t in model.tokenize(p)]).tobytes() for p in pieces], strict=True))
        return out

    def _joined(self, words: list[str]) -> dict[str, bytes]:
        # A text's first word has no space before it, so it isn't set apart from what stands there.
        alone = [w for w in words if w[:1] != " " or "\1" in w or not self.between]
        out = dict(zip(alone, self._whole(alone), strict=True))
        words = [w for w in words if w not in out]
        groups = [words[k:k + 100] for k in range(0, len(words), 100)]
        encoded = self._whole([BETWEEN.join(g) for g in groups])
        for group, ids in zip(groups, encoded, strict=True):
            ends = 4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == self.between[-1]) + 4
            stops = [*(ends - 4 * len(self.between)).tolist(), len(ids)]
            out.update(zip(group, [ids[a:b] for a, b in zip([0, *ends.tolist()], stops, strict=True)], strict=True))
        return out

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Cut texts before their spaces, and plain words around their marks too; also where each text's parts begin."""
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = data.slice(bounds[0], bounds[-1] - bounds[0])
        raw, bounds = np.frombuffer(data, np.uint8), bounds - bounds[0]
        kinds = KINDS[raw]
        accents = np.flatnonzero(raw == 0xC3)
        accents = accents[~np.isin(raw[accents + 1], (0x97, 0xB7))]  # signs for times and divided by
        kinds[accents] = kinds[accents + 1] = LETTER

        begins = np.append(kinds == SPACE, True)
        begins[bounds] = True
        if self.pieces:
            words = np.flatnonzero(begins)
            following = np.where(begins[1:], END, np.append(kinds[1:], END)).astype(np.uint8)
            strange = ~FOLLOWS.ravel()[kinds * np.uint8(6) + following]
            strange |= begins[:-1] & ((kinds == MARK) | (kinds == LINE))
            plain = np.ones(len(words), bool)
            plain[np.searchsorted(words, np.flatnonzero(strange), "right") - 1] = False
            marks = np.flatnonzero((kinds == MARK) | (kinds == LINE))
            marks = marks[plain[np.searchsorted(words, marks, "right") - 1]]
            begins[marks] = begins[marks + 1] = True
        begins = np.flatnonzero(begins)
        parts = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), data)
        return parts, np.searchsorted(begins, bounds)

    def _split(self, texts: pa.LargeStringArray) -> list[bytes]:
        """The ids of texts in which every space leads a word."""
        if not pc.sum(pc.binary_length(texts)).as_py():
            return [b""] * len(texts)
        parts, bounds = self._cut(texts)
        parts = parts.dictionary_encode()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(words).difference(self.known)
        self.repeated.update(w for w in words if w not in new)
        self.known.update(self._words(new))
        ids = pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(parts.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[bounds]
        return pa.Array.from_buffers(ids.type, len(texts), [None, pa.py_buffer(ends), joined]).to_pylist()

    def _batch(self, texts: pa.LargeStringArray) -> list[bytes]:
        lone = pc.or_(pc.match_substring_regex(texts, LONE_SPACE), pc.match_substring(texts, "\0"))
        whole, split = iter(self._whole(texts.filter(lone).to_pylist())), iter(self._split(texts.filter(pc.invert(lone))))
        out = [next(whole if x else split) + self.end for x in lone.to_pylist()]
        if len(self.known) > KEPT_WORDS:
            self.known, self.repeated = {w: self.known[w] for w in self.repeated}, set()
        return out

    def __call__(self, texts: pa.Array):
        """The ids of each text of an Arrow column, in order; only a batch of texts is held at a time."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(ends // BATCH_CHARS)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield from self._batch(texts.slice(a, b - a))
