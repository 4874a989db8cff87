"""Loads a Hugging Face `tokenizers` file and finds where texts can be split without changing their token ids."""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwatch.llm.batches import to_list_array, sizes_to_offsets, iter_chunks

DEFAULT_FILE = "word_bpe_49k.json"

# Latin-1 letters remain letters after normalization and lowercasing, so punctuation after one always starts a token.
# They are listed individually because Java regexes look up single characters in a bitmap but test ranges one by one.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_IS_LETTER = np.array([chr(code) in _LETTERS for code in range(0x100)])
_PUNCTUATION = ".,;:!?"
_ASCII_WHITESPACE = r" \t\n\x0B\f\r"
# The characters with Unicode's White_Space property.
_UNICODE_WHITESPACE = (
    _ASCII_WHITESPACE + r"\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)

# Both patterns behave identically in Java and Python.
BARE_WORD_PATTERN = (
    rf"[{_LETTERS}]+(?=[{_ASCII_WHITESPACE}{_PUNCTUATION}])|[^{_ASCII_WHITESPACE}]+"
)
SPACE_PREFIXED_WORD_PATTERN = (
    rf"[{_UNICODE_WHITESPACE}]*+[^{_UNICODE_WHITESPACE}]+|[{_UNICODE_WHITESPACE}]+"
)

_PROBE_TEXT = " It's  the\tend, isn't it?\n\nÉté: 12.5 of the x;y!\u00a0 So... \r\n"
_TEXTS_PER_BATCH = 256
_BYTES_PER_BATCH = 1 << 17


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled. The default file is in `$TOKENIZER_DIR`."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def detect_word_pattern(tokenizer: Tokenizer) -> str | None:
    """Return the word pattern for which per-word encoding matches full-text encoding on a probe text.

    The result is `BARE_WORD_PATTERN` for tokenizers that drop whitespace, `SPACE_PREFIXED_WORD_PATTERN` for
    byte-level tokenizers, and None if tokenization depends on the surrounding words.
    """

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for pattern in (BARE_WORD_PATTERN, SPACE_PREFIXED_WORD_PATTERN):
        if [
            token for word in re.findall(pattern, _PROBE_TEXT) for token in encode(word)
        ] == encode(_PROBE_TEXT):
            return pattern
    return None


def split_into_words(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace and between a letter and punctuation, for `BARE_WORD_PATTERN` tokenizers.

    Returns the words and each text's offsets into them. Words keep their leading whitespace so the split is zero-copy.
    """
    texts = texts.fill_null("")
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.empty(len(data) + 1, bool)
    for chunk_slice in iter_chunks(len(data), _BYTES_PER_BATCH):
        chunk = data[chunk_slice]
        is_boundary[:-1][chunk_slice] = (chunk == ord(" ")) | (chunk >= ord("\t")) & (
            chunk <= ord("\r")
        )
        punct_indices = chunk_slice.start + np.flatnonzero(
            np.any([chunk == punct for punct in _PUNCTUATION.encode()], axis=0)
        )
        prev_byte = data.take(punct_indices - 1, mode="clip")
        lead_byte = data.take(punct_indices - 2, mode="clip")
        # UTF-8 encodes code points 0xC0 to 0xFF as 0xC3 followed by the code point minus 0x40.
        is_boundary[punct_indices] = _IS_LETTER[
            np.where(
                prev_byte < 0x80, prev_byte, (prev_byte + 0x40) * (lead_byte == 0xC3)
            )
        ]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = (
            texts[start : start + _TEXTS_PER_BATCH]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        encoded.append(
            pa.array([encoding.ids for encoding in encodings], encoded[0].type)
        )
    return pa.concat_arrays(encoded)


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the same token ids as `encode_texts`, passing alphabetic words directly to the tokenizer's model.

    Normalizing and pre-tokenizing a word costs several times as much as applying the merges.
    """
    translation_table = _get_letter_translation_table(tokenizer)
    if translation_table is None:
        return encode_texts(tokenizer, words)
    is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
    alpha_indices = np.flatnonzero(is_alpha)
    other_indices = np.flatnonzero(~is_alpha)
    normalized_words = _translate_words(words.take(alpha_indices), translation_table)
    ids = []
    sizes = []
    for tokens in map(tokenizer.model.tokenize, normalized_words):
        sizes.append(len(tokens))
        for token in tokens:
            ids.append(token.id)
    encoded = [
        to_list_array(np.array(ids, np.int32), sizes_to_offsets(sizes)),
        encode_texts(tokenizer, words.take(other_indices)),
    ]
    return pa.concat_arrays(encoded).take(
        np.argsort(np.concatenate([alpha_indices, other_indices]))
    )


def _translate_words(words: pa.Array, translation_table: dict[int, str]) -> list[str]:
    """Apply the equivalent of `str.translate` to alphabetic words in a single vectorized lookup."""
    lookup = np.array([translation_table.get(code, "\n") for code in range(0x100)])
    letters = np.frombuffer(
        "\n".join([*words.to_numpy(zero_copy_only=False), ""]).encode("latin-1"),
        np.uint8,
    )
    code_points = lookup.take(letters).view("<u4")
    return (
        code_points.compress(code_points > 0)
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[:-1]
    )


def _get_letter_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its normalized, pre-tokenized form.

    Returns None unless alphabetic words reach the model unsplit, with each letter transformed independently.
    """

    def normalize(text: str) -> str:
        return (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        token.isalpha() or normalize(token).isalpha() for token in added_tokens
    ):
        return None
    translation_table = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS
    }
    probe = _LETTERS + _LETTERS[::-1]
    return (
        translation_table
        if pre_tokenize(probe) == [probe.translate(translation_table)]
        else None
    )
