"""Encode texts as token ids with a tokenizer from the `tokenizers` library.

Calling the library is by far the most expensive step, so results are cached per distinct word when
a tokenizer is known to encode words independently. All other tokenizers receive the full texts.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from ratebook.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    make_worker_cache,
    pieces,
    unpack_bytes,
)
from ratebook.llm.words import IDENTITY_TABLE, WordCache, split_words, translate_bytes

_TEXTS_PER_CALL = 16
_WORDS_PER_TEXT = 64

# Config of a tokenizer that lowercases, drops whitespace and encodes each run of letters
# independently, with an end-of-word suffix on its last token.
_END_OF_WORD_SUFFIX = "</w>"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_IS_LETTER, _IS_CAPITAL, _IS_SPACE, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (
        string.ascii_letters,
        string.ascii_uppercase,
        string.whitespace,
        '.,;:!?")#$%&*',
    )
)
# UTF-8 lead byte of U+00C0 to U+00FF, and continuation bytes of the non-letters U+00D7 and U+00F7.
_LATIN_LEAD, _LATIN_SIGNS = 0xC3, [0x97, 0xB7]


class TextEncoder:
    """Encodes text using a tokenizer file read once on the driver and sent to the executors."""

    def __init__(self, path: str, eos_token_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = eos_token_id
        self.id_count = 1 + max(
            eos_token_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")

    def packed_ids(self, spark: SparkSession, text_col: str) -> Column:
        """Return the full text's token ids packed as `id_type` bytes, adding only the EOS token."""
        get_tokenizer = make_worker_cache(
            spark, partial(load_tokenizer, self._definition)
        )
        id_type, eos_token_id = self.id_type, self._end_id

        @arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in pieces(batches):
                id_lists = get_tokenizer()(texts)
                offsets = id_lists.offsets.to_numpy()
                ids = np.insert(
                    id_lists.flatten().to_numpy().astype(id_type),
                    offsets[1:],
                    eos_token_id,
                )
                yield pack_bytes(
                    ids, (offsets + np.arange(len(offsets))) * id_type.itemsize
                )

        return token_ids(text_col)


def encodes_words_independently(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    config = json.loads(definition)
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


def load_tokenizer(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Load a tokenizer's JSON definition and return a function that maps texts to token ids."""
    # Each task has one core, so extra threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not encodes_words_independently(definition):
        return partial(_encode, tokenizer)
    vocabulary = tokenizer.get_vocab().items()
    word_ends = np.array(
        [
            token_id
            for token, token_id in vocabulary
            if token.endswith(_END_OF_WORD_SUFFIX)
        ]
    )
    # Normalization and pre-tokenization leave a-z words unchanged, so they need only the model.
    model_only_tokenizer = Tokenizer(tokenizer.model)
    model_only_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    cache = WordCache(
        partial(_encode_new_words, tokenizer, model_only_tokenizer, word_ends)
    )
    return partial(_encode_by_word, cache)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    batches = batched(
        (text.decode(errors="replace") for text in raw_texts), _TEXTS_PER_CALL
    )
    encodings = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return pa.array(
        [encoding.ids for encoding in chain.from_iterable(encodings)],
        pa.list_(pa.uint32()),
    )


def _encode_by_word(memo: WordCache, texts: pa.Array) -> pa.ListArray:
    # Deduplicate first, since a training mix contains consecutive copies of documents.
    texts = texts.dictionary_encode(null_encoding="encode")
    words = split_words(_normalize_texts(texts.dictionary), IDENTITY_TABLE)
    id_lists = memo(words.distinct).take(words.codes)
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())[words.bounds]
    ids = pa.ListArray.from_arrays(offsets, id_lists.flatten())
    return ids if len(ids) == len(texts) else ids.take(texts.indices)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce the number of distinct words without changing token ids: "Word," becomes "word ,"."""
    data, offsets = unpack_bytes(texts)
    data = np.append(data, np.uint8(ord(" ")))
    upper_indices = np.flatnonzero(
        translate_bytes(data, _IS_CAPITAL.tobytes()).view(bool)
    )
    # Preserve case before a combining accent, where lowercasing could change Unicode composition.
    next_bytes = data[upper_indices + 1]
    data[
        upper_indices[
            _IS_SPACE[data[upper_indices - 1]]
            & ((next_bytes < 128) | (next_bytes == _LATIN_LEAD))
        ]
    ] += 32
    punct_indices = 2 + np.flatnonzero(
        translate_bytes(data[2:], _IS_MARK.tobytes()).view(bool)
    )
    follows_accent = (data[punct_indices - 2] == _LATIN_LEAD) & ~np.isin(
        data[punct_indices - 1], _LATIN_SIGNS
    )
    split_indices = punct_indices[_IS_LETTER[data[punct_indices - 1]] | follows_accent]
    return pack_bytes(
        np.insert(data, split_indices, ord(" ")),
        offsets + np.searchsorted(split_indices, offsets),
    )


def _encode_new_words(
    tokenizer: Tokenizer, bare: Tokenizer, word_ends: np.ndarray, words: pa.Array
) -> pa.Array:
    is_alphabetic, is_ascii_lower = (
        pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
        for pattern in (r"^\pL+$", "^[a-z]+$")
    )
    id_lists = [
        _encode(tokenizer, words.filter(~is_alphabetic)),
        _encode_plain_words(
            tokenizer, word_ends, words.filter(is_alphabetic & ~is_ascii_lower)
        ),
        _encode_plain_words(bare, word_ends, words.filter(is_ascii_lower)),
    ]
    categories = is_alphabetic.astype(np.uint8) + is_ascii_lower
    return pa.concat_arrays(id_lists).take(
        np.argsort(np.argsort(categories, kind="stable"))
    )


def _encode_plain_words(
    tokenizer: Tokenizer, word_ends: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode alphabetic words in groups to cut call overhead, then split at end-of-word tokens."""
    groups = pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
    )
    ids = _encode(tokenizer, pc.binary_join(groups, " ")).flatten()
    end_offsets = 1 + np.flatnonzero(np.isin(ids.to_numpy(), word_ends))
    if len(end_offsets) != len(words):
        return _encode(tokenizer, words)
    return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)
