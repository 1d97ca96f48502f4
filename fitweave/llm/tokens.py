"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array

from fitweave.llm.common import per_worker

# Latin letters; a run of them that no other letter follows is a chunk of its own.
# Without İ (U+0130), whose lower case is two characters that a tokenizer may part.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
CHUNK = re.compile(rf" ?[{LATIN}]+(?![^\x00-@\[-`{{-\x7f])|\n(?=\S)|[ \n]*[^ \n]+|[ \n]+")
WORD = re.compile(f" ?[{LATIN}]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
# Byte-level vocabularies write each byte as a character: visible ones as
# themselves, the others as those from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: b for b in VISIBLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - VISIBLE))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    The supported tokenizers never merge across the end of a run of letters or
    the start of a run of white space, so a text's ids are those of its chunks
    joined together. Chunks repeat a lot and are remembered, which is
    many times faster than encoding whole texts. A text with white space other
    than blanks and line feeds goes to the tokenizer whole.
    """

    def __init__(self, path: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer, self._limit = Tokenizer.from_file(path), limit
        self._memo: dict[str, bytes] = {}
        self._lower = self._tokenizer.normalizer is not None
        words = ["Probe", " Probe", " größe", "À"]
        self._direct = self._encode_words(words) == self._encode(words)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Runs of letters straight through the tokenizer's model, without its other steps."""
        if self._lower:
            words = [w.strip(" ").lower() for w in words]
        merge = self._tokenizer.model.tokenize
        return [array("I", [t.id for t in merge(w.encode().decode("latin-1").translate(BYTE_CHARS))]).tobytes()
                for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [None if OTHER_SPACE.search(t) else CHUNK.findall(t) for t in texts]
        new = set().union(*(c for c in chunks if c)).difference(self._memo)
        if len(self._memo) + len(new) > self._limit:
            self._memo.clear()
            new = set().union(*(c for c in chunks if c))
        runs = [c for c in new if self._direct and WORD.fullmatch(c)]
        self._memo.update(zip(runs, self._encode_words(runs)))
        rest = list(new.difference(runs))
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            self._memo.update(zip(part, self._encode(part)))
        known = self._memo.__getitem__
        return [self._encode([t])[0] if c is None else b"".join(map(known, c))
                for t, c in zip(texts, chunks)]


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return per_worker("encoder", path, lambda: Encoder(path))
