"""Tokenize documents with the ``tokenizers`` library.

Most words in a corpus are repeats. Texts are therefore split at boundaries that no token can span,
and each worker caches the token ids of the segments it has seen. The result is identical to
tokenizing the unsplit text.
"""

import codecs
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from candlemill.llm.batches import (
    Batches,
    to_bytes_list,
    to_binary_array,
    rebatch_by_size,
    flat,
)
from candlemill.llm.corpus import select_texts

# A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_BATCH_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 800_000
_MAX_CACHED_SEGMENT_BYTES = 32

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map non-printable Latin-1 bytes to code points from U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Punctuation that never appears in contractions or special tokens.
_PUNCTUATION = '!"#$%&()*+,-.:;=?@'

_SPACE = 1
_LETTER = 2
_MARK = 4
_OTHER_VISIBLE = 8
_CHAR_CLASSES = (
    dict.fromkeys(string.printable, _OTHER_VISIBLE)
    | dict.fromkeys(string.whitespace, _SPACE)
    | dict.fromkeys(string.ascii_letters, _LETTER)
    | dict.fromkeys(_PUNCTUATION, _MARK)
)
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each row, with ``end_id`` appended to the ids.

    Null texts are treated as empty, rows with a null ``doc_id`` are dropped, extra columns are
    ignored, and empty input produces no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the dictionary acts as a per-worker cache.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    encode = partial(_tokenize_batches, shared, _splits_at_words(tokenizer), end_id)
    return select_texts(docs).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary"
    )


def encode_in_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    encode: Callable[[str], list[int]],
    cache: dict[bytes, bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode concatenated texts segment by segment and return the token ids and per-text offsets.

    ``split_mask`` marks the bytes after which a segment ends.
    """
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[1:-1] = split_mask
    is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    segments = to_binary_array(data, bounds).dictionary_encode()
    unique_segments = to_bytes_list(segments.dictionary)
    encoded = list(map(cache.get, unique_segments))
    for index in [index for index, ids in enumerate(encoded) if ids is None]:
        segment = unique_segments[index]
        ids = encode(segment.decode(errors="replace"))
        encoded[index] = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(cache) < _MAX_CACHE_ENTRIES
            and len(segment) <= _MAX_CACHED_SEGMENT_BYTES
        ):
            cache[segment] = encoded[index]
    ids, id_offsets = flat(
        pa.array(encoded, pa.large_binary()).take(segments.indices), ID_TYPE
    )
    return ids, id_offsets[np.searchsorted(bounds, offsets)]


def _tokenize_batches(
    shared: Broadcast, by_words: bool, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tokenizer, cache = shared.value
    tokenize_word = tokenizer.model.tokenize

    def encode(segment: str) -> list[int]:
        if by_words and _LATIN_WORD.fullmatch(segment):
            # Skip the pre-tokenizer: it wouldn't split a plain word and costs more than the merges.
            byte_level_word, _ = codecs.charmap_decode(
                segment.encode(), "strict", _BYTE_TO_UNICODE
            )
            return [token.id for token in tokenize_word(byte_level_word)]
        return tokenizer.encode(segment, add_special_tokens=False).ids

    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        data, offsets = flat(batch["text"])
        split_mask = _find_word_ends(data) & by_words
        ids, id_offsets = encode_in_segments(data, offsets, split_mask, encode, cache)
        ids = np.insert(ids, id_offsets[1:], end_id)
        id_offsets = id_offsets + np.arange(len(id_offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(id_offsets),
                "ids": to_binary_array(ids, id_offsets),
            }
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer, which always splits where ``_find_word_ends`` does."""
    config = json.loads(tokenizer.to_str())
    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are followed by a word boundary.

    Boundaries fall before whitespace, after a single newline, and between a Latin letter and
    punctuation.
    """
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    # No two-byte character from U+00C0 on is whitespace. Up to U+00FF, all but two are letters.
    lead_indices = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF))
    is_letter = (data[lead_indices] == 0xC3) & ~np.isin(
        data[lead_indices + 1], list("×÷".encode())
    )
    classes[lead_indices] = classes[lead_indices + 1] = np.where(
        is_letter, _LETTER, _OTHER_VISIBLE
    )

    visible = classes >= _LETTER
    ends = (visible[:-1] & (classes[1:] == _SPACE)) | (
        classes[:-1] ^ classes[1:] == _LETTER | _MARK
    )
    ends[1:] |= visible[:-2] & (data[1:-1] == ord("\n")) & visible[2:]
    return ends
