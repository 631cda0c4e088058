"""Token ids of whole texts, from tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space as Unicode defines it, which is what tokenizer files mean by \s.
_SPACE = "\t-\r \x85\xa0  -     　"
# A run of Latin letters that a blank or plain punctuation ends: always a piece of its own.
# Not so with \u0130, whose lower case ends in a combining mark.
_WORD = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-ɏ]++(?=[ \n.,|]|$)"
# A single word of Latin-1 letters, which the BPE model can encode without the steps before it.
_PLAIN = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")

# Encoded pieces that a process remembers before it starts anew.
REMEMBERED = 1_300_000
# Unseen pieces that one call encodes.
JOINED = 1_000
# Texts that are encoded together; fewer calls for unseen pieces, but more text held at a time.
TEXTS = 1_024


def _lowered(text: str) -> str:
    """A-Z in lower case, so that fewer pieces differ.  Texts beyond Latin-1 stay as
    they are: a combining mark may join a small letter but not its capital."""
    try:
        return text.encode("latin-1").lower().decode("latin-1")
    except UnicodeEncodeError:
        return text


def _byte_letters() -> np.ndarray:
    """Code point of the letter that byte-level files write for each byte: itself
    where it is printable in Latin-1, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = np.arange(256, dtype="<u4")
    others = [b for b in range(256) if b not in printable]
    letters[others] = np.arange(256, 256 + len(others))
    return letters


_BYTE_LETTERS = _byte_letters()
_LINE_END = chr(_BYTE_LETTERS[ord("\n")])


class TextEncoder:
    """Encodes texts to ids (little-endian unsigned 32-bit), remembering the pieces it has met.

    Byte-level and word-level BPE files encode each white-space-separated
    piece by itself, so a piece is encoded once and then looked up.  Arrow
    splits the texts at blanks and line ends and finds the distinct parts, so
    Python sees a part once for many texts.  Files of
    other kinds encode every text as a whole.  Strings of special tokens that
    stand in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        first = config.get("pre_tokenizer") or {}
        self.pieces = self.separator = None
        if first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space") \
                and not config.get("normalizer"):
            self.pieces = re.compile(f" ?{_WORD}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
            self.separator = "\n"
            self.marked = {" ": "\0 ", "\n": "\0\n"}
            # Longer runs of white space can be one piece, so they may not be split.
            self.unsplit = f"[{_SPACE}][ \n](?:[{_SPACE}]|$)|\\x00"
        elif config["model"].get("end_of_word_suffix") and not self._ids(" \n"):
            self.pieces = re.compile(f"{_WORD}|[^ \n\t\r]+")
            self.separator = " \0 "
            self.marked = {" ": "\0", "\n": "\0"}
            self.unsplit = "\\x00"
        if self.pieces is not None:
            self.separator_id = np.frombuffer(self._ids(self.separator), "<u4")[0]
        self.lowers = '"Lowercase"' in json.dumps(config.get("normalizer"))
        self.known: dict[str, bytes] = {}  # ids of each piece

    def _ids(self, text: str) -> bytes:
        return self._all_ids([text])[0]

    def _all_ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> list[bytes]:
        """Encode unseen plain words by the model alone; their letters are looked up all at once."""
        if not words:
            return []
        text = "\n".join(words)
        raw = np.frombuffer((text.lower() if self.lowers else text).encode(), np.uint8)
        letters = _BYTE_LETTERS[raw].tobytes().decode("utf-32-le").split(_LINE_END)
        tokens = list(map(self.tokenizer.model.tokenize, letters))
        raw = np.array([t.id for word in tokens for t in word], "<u4").tobytes()
        ends = itertools.accumulate([4 * len(word) for word in tokens], initial=0)
        ids = [raw[a:b] for a, b in itertools.pairwise(ends)]
        self.known.update(zip(words, ids))
        return ids

    def _learn(self, new: list[str]) -> None:
        """Encode unseen pieces: plain words by the model alone, the others many in
        one call, joined by a separator that has an id of its own."""
        words = list(filter(_PLAIN.fullmatch, new))
        self._learn_words(words)
        new = list(set(new).difference(words))
        mark = self.separator.strip(" ")
        joined = [p for p in new if mark not in p and not p.isspace()]
        if len(joined) < len(new):
            alone = list(set(new).difference(joined))
            self.known.update(zip(alone, self._all_ids(alone)))
        groups = [joined[at:at + JOINED] for at in range(0, len(joined), JOINED)]
        for group, raw in zip(groups, self._all_ids([self.separator.join(g) for g in groups])):
            cuts = 4 * np.flatnonzero(np.frombuffer(raw, "<u4") == self.separator_id)
            starts, ends = [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(raw)]
            if len(starts) == len(group):
                self.known.update((piece, raw[a:b]) for piece, a, b in zip(group, starts, ends))
            else:  # a piece holds the separator's id
                self.known.update(zip(group, self._all_ids(group)))

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self.pieces.findall, texts))
        pieces = list(itertools.chain.from_iterable(cut))
        ids = list(map(self.known.get, pieces))
        missed = [nth for nth, raw in enumerate(ids) if raw is None]
        if missed:
            self._learn(list({pieces[nth] for nth in missed}))
            for nth in missed:
                ids[nth] = self.known[pieces[nth]]
        ends = itertools.accumulate(map(len, cut), initial=0)
        return [b"".join(ids[a:b]) for a, b in itertools.pairwise(ends)]

    def _by_parts(self, texts: pa.Array) -> list[bytes]:
        if not len(texts):
            return []
        for blank, marked in self.marked.items():
            texts = pc.replace_substring(texts, blank, marked)
        split = pc.split_pattern(texts, "\0")
        parts = split.values.dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        found = list(map(self.known.get, distinct))
        missed = [nth for nth, raw in enumerate(found) if raw is None]
        # Most unseen parts are one plain word, which need not be cut into pieces.
        words = [nth for nth in missed if _PLAIN.fullmatch(distinct[nth])]
        for nth, raw in zip(words, self._learn_words([distinct[nth] for nth in words])):
            found[nth] = raw
        missed = [nth for nth in missed if found[nth] is None]
        for nth, raw in zip(missed, self._by_pieces([distinct[nth] for nth in missed])):
            found[nth] = self.known[distinct[nth]] = raw
        ids = pa.array(found, pa.large_binary()).take(parts.indices)
        # The ids of all parts now lie end to end, so a text's ids are one stretch.
        _, ends, raw = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        raw = memoryview(raw or b"")
        return [bytes(raw[a:b]) for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.pieces is None or not texts:
            return self._all_ids(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if self.lowers:
            texts = [_lowered(t) for t in texts]
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, self.unsplit)
        parts = iter(self._by_parts(column.filter(pc.invert(whole))))
        pieces = iter(self._by_pieces(column.filter(whole).to_pylist()))
        return [next(pieces if w else parts) for w in whole.to_pylist()]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file; later tasks find it warm."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that few texts are held decoded at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_list(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]
