"""Batch encoding of texts to token ids, packed as little-endian unsigned 32-bit integers."""

import re
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
# Word cache limit: about 80 MB per Python worker.
MAX_REMEMBERED_WORDS = 600_000

# Latin letters that lowercase to a single character, and trailing punctuation that is tokenized separately.
_LETTERS = "".join(
    char for char in map(chr, range(0x180)) if char.isalpha() and len(char.lower()) == 1
)
_MARKS = '!"#$%&()*+,-./:;?'
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{re.escape(_MARKS)}]*)$"


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids into the binary format used to store sequences."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without adding special tokens.

    If a tokenizer discards whitespace and case, a text's ids are the concatenation of its words' ids. When
    a probe text confirms this, each word is encoded once and cached, since words repeat often.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = {}
        self._by_word = False
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if pre_tokenizer := tokenizer.pre_tokenizer:
            self._spelling = {
                ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in _LETTERS
            }
            punctuated = " ".join(f"So{mark} a{mark}{_MARKS}" for mark in _MARKS)
            probe = [
                f" It's  12,\tor\r\n\x0b\x0c{_LETTERS} {' '.join(_LETTERS)} {punctuated}".encode()
            ]
            self._by_word = self._word_by_word(probe) == self._whole(probe)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode per word, splitting and rejoining in Arrow so Python handles each distinct word once per batch."""
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        ids = pc.binary_join_element_wise(
            self._recalled(pc.utf8_lower(letters.fill_null("")), self._by_model),
            self._recalled(pc.coalesce(punctuation, words.dictionary), self._whole),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _recalled(
        self, segments: pa.Array, encode: Callable[[list[bytes]], Iterable[bytes]]
    ) -> pa.Array:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            self._known.clear()
        dict_array = segments.view(pa.binary()).dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct))
        cache_misses = [idx for idx, cached in enumerate(ids) if cached is None]
        for idx, encoded in zip(
            cache_misses, encode([distinct[idx] for idx in cache_misses])
        ):
            ids[idx] = self._known[distinct[idx]] = encoded
        return pa.array(ids, pa.binary()).take(dict_array.indices)

    def _by_model(self, words: list[bytes]) -> Iterable[bytes]:
        """Call the model directly: lowercase words only need mapping to its alphabet, not normalising or splitting."""
        tokenize = self._tokenizer.model.tokenize
        for word in map(bytes.decode, words):
            yield ids_to_bytes(
                [
                    token.id
                    for token in tokenize(
                        word if word.isascii() else word.translate(self._spelling)
                    )
                ]
            )

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            ids_to_bytes(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in each Python worker."""
    return Encoder(Tokenizer.from_str(definition))
