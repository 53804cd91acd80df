"""Token ids of many texts, made word by word.

Tokenizers treat most words alone, so a word that was seen before needs no second
look.  Each function here cuts texts only where the tokenizer cuts them itself;
the ids are those of the whole texts.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 300_000  # words per worker and tokenizer, where nothing else is said
# White space as Unicode defines it, without the carriage return, which some vocabularies join to the word before it.
BLANK = "\t\n\x0b\x0c \x85\xa0  -     　"
_with_blanks = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+").findall
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def words_with_blanks(text: str) -> list[str]:
    """Words, each with the white space before it."""
    return [text] if "\r" in text else _with_blanks(text)


def words_between_spaces(text: str) -> list[str]:
    """What stands between spaces and line ends."""
    return text.replace("\n", " ").split(" ")


class WordIds:
    """Ids of lists of words; ``encode`` gives those of unseen words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (one more entry than texts)."""
        if len(self.known) > self.remembered:
            self.known.clear()
        unseen = list(set(chain.from_iterable(texts)).difference(self.known))
        self.known.update(zip(unseen, (array("i", ids).tobytes() for ids in self.encode(unseen))))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        starts = np.zeros(len(packed) + 1, np.int64)
        np.cumsum([len(ids) // 4 for ids in packed], out=starts[1:])
        return np.frombuffer(b"".join(packed), np.int32), starts


def byte_chars() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def byte_level(path: str) -> tuple[WordIds, list[bytes]]:
    """A byte-level BPE vocabulary in JSON: ids of words with blanks, and the bytes of each id.

    Special tokens in a text are plain text.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    chars, special = byte_chars(), {token.content for token in Tokenizer.from_file(path).get_added_tokens_decoder().values()}
    ranks = {bytes(map(chars.__getitem__, entry)): rank for entry, rank in vocabulary.items() if entry not in special}
    coder = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return WordIds(lambda words: map(coder.encode_ordinary, words)), pieces


def pieces_model(path: str) -> tuple[WordIds, list[bytes]]:
    """A SentencePiece model: ids of words with blanks, and the bytes of each id.

    A word whose pieces don't join to its own bytes has the single id -1.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(size)
    ]
    # No piece holds a line end, so nothing joins across one, and the word's own pieces follow it.
    lead = len(model.encode("\n"))

    def encode(words: list[str]) -> Iterable[Sequence[int]]:
        for word, ids in zip(words, model.encode(["\n" + word for word in words], num_threads=1)):
            ids = ids[lead:]
            yield ids if b"".join(map(pieces.__getitem__, ids)) == word.encode() else [-1]

    return WordIds(encode), pieces


def lower_case_words(path: str) -> WordIds:
    """A lower-case BPE vocabulary with word ends: ids of words between spaces."""
    whole = Tokenizer.from_file(path)
    # Latin text is lower-cased and split here; all else, and what looks like a special token, goes the slower way.
    latin = re.compile("[!-~¡-¬®-įĲ-ſ]*").fullmatch
    letters, digits = "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"
    split = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{letters}{digits}]+").findall
    char_of = {byte: char for char, byte in byte_chars().items()}
    parts: dict[str, list[int]] = {}

    def part(text: str) -> list[int]:
        if text not in parts:
            if len(parts) > REMEMBERED:
                parts.clear()
            parts[text] = [token.id for token in whole.model.tokenize(text.encode().decode("latin-1").translate(char_of))]
        return parts[text]

    def encode(words: list[str]) -> Iterable[Sequence[int]]:
        for word in words:
            if latin(word) and "<|" not in word:
                yield list(chain.from_iterable(map(part, split(word.lower()))))
            else:
                yield whole.encode(word, add_special_tokens=False).ids

    return WordIds(encode, 3 * REMEMBERED)
