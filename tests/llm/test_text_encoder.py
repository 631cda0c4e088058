"""The remembering encoder gives the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random

import pytest

from orderlake.llm.tokens import TextEncoder

# Parts where pieces begin, end or join: white space, marks, capitals that change length in lower case.
PARTS = ["a", "B", "é", "É", "ß", " ", "  ", "   ", "\n", "\n\n", " \n", "\t", "\r", "\0", ".", ",", "...", "|", "'s", "'S",
         "don't", "7", "42", "İ", "H̱", "́", "漢字", "🙂", "<|endoftext|>", "　", "\x85", "\xa0", "Word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(14))) for _ in range(20_000)]
    whole = [b"".join(i.to_bytes(4, "little") for i in e.ids)
             for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time, all pieces are known
        got = [ids for at in range(0, len(texts), 700) for ids in encoder.encode(texts[at:at + 700])]
        assert got == whole
    assert encoder.encode([]) == []
    assert encoder.encode(["\0"]) == whole_ids(encoder, "\0")


def whole_ids(encoder: TextEncoder, text: str) -> list[bytes]:
    return [b"".join(i.to_bytes(4, "little") for i in encoder.tokenizer.encode(text, add_special_tokens=False).ids)]


def test_unseen_plain_words_are_not_cut_into_pieces(monkeypatch):
    encoder, cut = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    by_pieces = encoder._by_pieces
    monkeypatch.setattr(encoder, "_by_pieces", lambda texts: cut.extend(texts) or by_pieces(texts))
    text = "Plain words été, and others"
    assert encoder.encode([text]) == whole_ids(encoder, text)
    assert cut == [" été,"]


def test_a_part_is_looked_up_once_for_many_texts():
    class Counted(dict):
        asked = []

        def get(self, piece):
            self.asked.append(piece)
            return super().get(piece)

    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.known = Counted()
    text = "Plain words and words"
    assert encoder.encode([text, text]) == whole_ids(encoder, text) * 2
    assert sorted(Counted.asked) == [" and", " words", "Plain"]
