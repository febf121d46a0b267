"""Token ids of whole texts from the tokenizers library, remembered chunk by chunk.

Natural text repeats its words, so a worker encodes each distinct chunk of
text once and looks the rest up. A chunk is cut only where the tokenizer
itself always cuts, so the joined ids equal those of the whole text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

#: Texts in work at once, so that a run of very long ones stays small in memory.
TEXTS_AT_ONCE = 250

#: Remembered chunks per worker: about 200 bytes each, in two generations.
MEMO_CHUNKS = 400_000


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the rest take the
    characters from U+0100 on, in byte order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return [chr(byte) if byte in shown else chr(0x100 + hidden.index(byte)) for byte in range(256)]


def word_and_mark(chunk: str) -> tuple[str, str]:
    """A chunk and the punctuation after its last letter, which tokenizers that cut at letters encode apart."""
    word = chunk.rstrip(",.!?;:")
    return (word, chunk[len(word):]) if word and word[-1].lower().isalpha() else (chunk, "")


class ChunkEncoder:
    """Encodes chunked texts to little-endian unsigned 32-bit ids.

    The vocabulary must be byte-level and cut at letters. Chunks of letters
    alone, most of any text, need no cutting and go straight to the merges,
    many at a time. The memory of encoded chunks is bounded: when the
    younger generation is full it becomes the older one, and chunks still in
    use move back on their next lookup.
    """

    def __init__(self, tokenizer_json: str, memo: int = MEMO_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.merges = Tokenizer(self.tokenizer.model)
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        vocabulary = self.merges.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]
        self.shown = dict(enumerate(byte_characters()))
        self.memo = memo
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def as_word(self, part: str) -> str | None:
        """The part as the merges see it, if it is one word; a vocabulary without a normalizer keeps a space before it.

        Normalizers compose characters and fold case, so they leave
        lower-case ASCII words as they are.
        """
        if part.isascii() and part.islower() and part.isalpha():
            return part
        if self.tokenizer.normalizer:
            part = letters = self.tokenizer.normalizer.normalize_str(part)
        else:
            letters = part.removeprefix(" ")
        if not letters.isalpha():
            return None
        return part.encode().decode("latin-1").translate(self.shown)

    def encode_parts(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        words = {part: word for part in parts if (word := self.as_word(part))}
        if words:
            ids = np.array(self.merges.encode(list(words.values()), is_pretokenized=True, add_special_tokens=False).ids, dtype="<u4")
            ends = np.cumsum([len(word) for word in words.values()])
            ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)
            data, start = ids.tobytes(), 0
            for part, end in zip(words, ends.tolist()):
                yield part, data[start:end]
                start = end
        others = [part for part in parts if part not in words]
        for part, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            yield part, struct.pack(f"<{len(encoding.ids)}I", *encoding.ids)

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        young, old = self.young, self.old
        missing = set(chain.from_iterable(texts)).difference(young)
        young.update((chunk, old[chunk]) for chunk in missing if chunk in old)
        parts = {chunk: word_and_mark(chunk) for chunk in missing if chunk not in old}
        young.update(self.encode_parts(list(set(chain.from_iterable(parts.values())).difference(young))))
        young.update((chunk, young[word] + young[mark]) for chunk, (word, mark) in parts.items() if mark)
        encoded = [b"".join(map(young.__getitem__, chunks)) for chunks in texts]
        if len(young) > self.memo:
            self.old, self.young = young, {}
        return encoded


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    return ChunkEncoder(tokenizer_json)


def encode_texts(texts: list[str | None], split: Callable[[str], list[str]], tokenizer_json: str) -> list[bytes]:
    """The ids of each text; ``split`` cuts a text where the tokenizer always cuts. A null text has none."""
    return chunk_encoder(tokenizer_json).encode([split(text) if text else [] for text in texts])
