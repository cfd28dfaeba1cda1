"""Token ids of whole texts with a byte-level BPE tokenizer file, encoding each distinct word once.

White space never joins two tokens of such a tokenizer, so the ids of a text are the ids of its
pieces between blanks or line ends in a row. Each Python worker remembers the pieces it has met, up to a limit.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

REMEMBERED_PIECES = 800_000
#: Letters below this code point are lower-cased and composed alike by Python and the tokenizer.
_LATIN_END = "ɐ"


def tokenizer_source(path: str | None = None) -> str:
    """The tokenizer file's content, read once by the driver; the default file is in $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level BPE: itself if printable, else the next one from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


WORD_END = "</w>"
#: Signs that are cut off the end of a piece. An apostrophe may belong to the letters behind it.
SIGNS = "!\"#$%&()*+,-./:;=?@[]^_`{|}~"


def word_merger(source: str) -> tiktoken.Encoding:
    """Joins the bytes of one word by the merges of a BPE file with word ends; a zero byte stands for the end.

    Ids must follow the order of the merges, since they give the order in which bytes are joined. The ids of
    last letters come before all merges, so the end joins the last letter first.
    """
    model, letters = json.loads(source)["model"], {ord(letter): byte for byte, letter in byte_letters().items()}
    vocabulary = model["vocab"]
    joined = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    ranks = {}
    for token, i in vocabulary.items():
        body = token.removesuffix(WORD_END)
        if all(ord(x) in letters for x in body):
            ranks.setdefault(body.translate(letters).encode("latin-1") + b"\0" * (body != token), i)
    ends = [i for token, i in ranks.items() if len(token) == 2 and token[1] == 0]
    if joined != sorted(joined) or max(ends) > joined[0]:
        raise ValueError("the ids of the BPE file must follow the order of its merges")
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class _Pieces(dict):
    """Ids of pieces between blanks; a piece that is asked for and not there is encoded."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.merge = word_merger(source).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(SIGNS)
        if stem != piece and stem[-1:].lower().isalnum():
            # Letters and digits never share a token with the signs behind them; some in lower case end in a mark, which may.
            ids = self[stem] + self[piece[len(stem):]]
        elif stem.isalpha() and (stem.isascii() or max(stem) < _LATIN_END and stem.lower().isalpha()):
            # The tokenizer's normaliser and splitter leave a run of Latin letters in one part.
            found = self.merge(stem.lower() + "\0")
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, source: str):
        self.known = _Pieces(source)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, (text or "").replace("\n", " ").split(" "))) for text in texts]


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(source: str) -> TextEncoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    key = hash(source)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(source)
    return _ENCODERS[key]
