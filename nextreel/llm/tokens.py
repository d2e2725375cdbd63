"""Text encoding with a ``tokenizers`` file and a per-word cache of token ids."""

import json
import re
from itertools import islice
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nextreel.llm.batches import lengths_to_offsets, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-worker cache limits: the number of words, and the length in bytes of a cacheable word.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 64


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_lookup_table(ascii_letters.encode())
_VISIBLE = _byte_lookup_table((ascii_letters + digits + punctuation).encode())
_PERIOD_OR_COMMA = _byte_lookup_table(b".,")
# ASCII letters and the UTF-8 lead bytes of U+00C0 to U+0FFF, a range that contains no whitespace.
_WORD_START = _byte_lookup_table(ascii_letters.encode() + bytes(range(0xC3, 0xE1)))
_SPACE, _NEWLINE = b" \n"


class CachingEncoder:
    """A faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer never merges across words, so texts are split at guaranteed word
    boundaries and only uncached words are tokenized. Other tokenizers receive whole texts. Any
    truncation or padding configured in the tokenizer file is disabled.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as ``TOKEN_ID_DTYPE``. Texts must be non-null."""
        data, text_offsets = flatten_bytes(texts)
        if not self._by_words:
            return self._tokenize(_split_at_offsets(data.tobytes(), text_offsets))
        is_boundary = _find_word_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_word_ids = pa.array(
            self._ids_of(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(distinct_word_ids.take(words.indices))
        return _split_at_offsets(
            ids.tobytes(), id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        uncached_words = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = self._tokenize_words(uncached_words)
        cacheable = (
            entry
            for entry in zip(uncached_words, new_ids)
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._known.update(islice(cacheable, MAX_CACHED_WORDS - len(self._known)))
        new_ids_iter = iter(new_ids)
        return [next(new_ids_iter) if ids is None else ids for ids in cached_ids]

    def _tokenize_words(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words, concatenating them where safe and splitting the ids by token length."""
        data = b"".join(words)
        offsets = lengths_to_offsets(map(len, words))
        padded = np.frombuffer(data + b"\0\0", np.uint8)
        can_concat = (padded[offsets] == _SPACE) & _WORD_START[padded[offsets + 1]]
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::WORDS_PER_CALL] = False
        ids = np.frombuffer(
            b"".join(self._tokenize(_split_at_offsets(data, offsets[~can_concat]))),
            TOKEN_ID_DTYPE,
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return _split_at_offsets(ids.tobytes(), token_offsets * TOKEN_ID_DTYPE.itemsize)

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> list[bytes]:
    offset_list = offsets.tolist()
    return [data[start:end] for start, end in zip(offset_list, offset_list[1:])]


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer splits unmodified text by the standard byte-level regex only."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(model.get(option) for option in ("dropout", "end_of_word_suffix"))
        and not model.get("continuing_subword_prefix")
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where splitting leaves byte-level pre-tokenization unchanged."""
    prev_byte = np.append(np.uint8(0), data)
    next_byte = np.append(data, np.uint8(0))
    is_word_start = _WORD_START[next_byte]
    prev_byte[text_offsets], is_word_start[text_offsets] = 0, False
    precedes_word = np.append(is_word_start[1:], False)
    ends_line = (next_byte == _NEWLINE) & _VISIBLE[prev_byte]
    starts_line = np.append(False, ends_line[:-1]) & is_word_start
    return (
        (next_byte == _SPACE) & precedes_word
        | _PERIOD_OR_COMMA[next_byte] & _LETTER[prev_byte]
        | ends_line
        | starts_line
    )
