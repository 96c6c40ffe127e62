"""A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

Only the library's Unicode normalizer and pre-tokenizer are used, as a fallback for text that is not
a plain word. Token ids are computed by :mod:`tickloom.llm.bpe_merges`.
"""

import json
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tickloom.llm.bpe_merges import NUM_BASE_SYMBOLS, END_OF_WORD_OFFSET, MergeTable
from tickloom.llm.ragged import from_byte_buffer, to_byte_buffer

# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Normalizer and pre-tokenizer configuration for lowercase-word vocabularies.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LOWERCASE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"


class Tokenizer:
    """Encodes and decodes Arrow columns, matching ``tokenizers`` without adding special tokens.

    Two layouts are supported: plain byte-level and lowercase words. Any other raises
    ``ValueError``.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_model(spec)
        self._lower_words = _is_lowercase_layout(spec)
        hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._merges, self._ids = _read_merges(spec["model"])

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_ids = {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        self._joins_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self.special_ids.items()
        }
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(self.size)], pa.binary()
        )

    @property
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token, indexed by id."""
        return self._spellings

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text to token ids. Each distinct chunk of text is encoded only once."""
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(data, offsets)
        chunks = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. A null list gives empty text."""
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        token_bytes = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        if token_bytes.null_count:
            offsets -= np.searchsorted(
                pc.indices_nonzero(token_bytes.is_null()), offsets
            )
            token_bytes = token_bytes.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), token_bytes)
        joined = pc.binary_join(token_lists, b"" if self._joins_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that are word boundaries in both layouts, in any context."""
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_latin1_letter = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
        is_letter[:-1] |= is_latin1_letter
        is_letter[1:] |= is_latin1_letter
        is_visible = is_letter | ((data > 0x20) & (data < 0x7F))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_letter[1:]
        is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
        # A text's trailing space is not the leading space of the next text's first word.
        is_boundary[offsets - 1] = False
        for start, end in self._special_spans(data, offsets):
            is_boundary[start + 1 : end] = False
            is_boundary[[start, end]] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data.data, *span)
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        fallback_chunks = chunks.filter(~is_plain).to_pylist()
        if self._lower_words:
            plain_words = pc.utf8_lower(
                pc.ascii_ltrim(plain_words.cast(pa.large_string()), " ")
            ).cast(chunks.type)
        words_by_chunk = [
            [] if chunk in self.special_ids else self._words_of(chunk)
            for chunk in fallback_chunks
        ]
        fallback_words = pa.array(
            [word for words in words_by_chunk for word in words], chunks.type
        )
        ids_by_word = self._encode_words(
            pa.concat_arrays([plain_words, fallback_words])
        )

        word_offsets = np.cumsum([0, *map(len, words_by_chunk)]) + len(plain_words)
        ids = ids_by_word.values.to_numpy()
        id_offsets = ids_by_word.offsets.to_numpy()[word_offsets]
        fallback_ids = [
            [self.special_ids[chunk]] if chunk in self.special_ids else ids[start:stop]
            for chunk, (start, stop) in zip(fallback_chunks, pairwise(id_offsets))
        ]
        combined_ids = pa.concat_arrays(
            [ids_by_word[: len(plain_words)], pa.array(fallback_ids, ids_by_word.type)]
        )
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return combined_ids.take(input_order)

    def _words_of(self, chunk: bytes) -> list[bytes]:
        text = chunk.decode(errors="replace")
        normalized = self._normalizer.normalize_str(text) if self._lower_words else text
        return [
            _token_to_bytes(word)
            for word, _ in self._splitter.pre_tokenize_str(normalized)
            if word
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        symbols = data.astype(np.int16)
        if self._ids[END_OF_WORD_OFFSET] != self._ids[0]:
            symbols[offsets[1:] - 1] += END_OF_WORD_OFFSET
        tokens, token_offsets = self._merges.encode(symbols, offsets)
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), self._ids[tokens]
        )


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from JSON. It is serialized with tasks, so executors don't need the file."""
    return Tokenizer(Path(path).read_text(encoding="utf-8"))


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _read_merges(model: dict) -> tuple[MergeTable, np.ndarray]:
    """Return the merge table and an array mapping its symbols to vocabulary ids."""
    alphabet = [
        chr(code) for code in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
    ]
    tokens = alphabet + [
        char + (model.get("end_of_word_suffix") or "") for char in alphabet
    ]
    token_to_symbol = {
        tokens[symbol]: symbol for symbol in reversed(range(NUM_BASE_SYMBOLS))
    }
    pairs = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in token_to_symbol
            or right not in token_to_symbol
            or left + right in token_to_symbol
        ):
            raise ValueError(
                f"merge {merge!r} does not make a new token of two earlier ones"
            )
        pairs.append((token_to_symbol[left], token_to_symbol[right]))
        token_to_symbol[left + right] = len(tokens)
        tokens.append(left + right)
    return MergeTable(pairs), np.array(
        [model["vocab"][token] for token in tokens], np.int32
    )


def _validate_model(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    if (
        model["type"] != "BPE"
        or has_unsupported_options
        or decoder["type"] != "ByteLevel"
    ):
        raise ValueError("only plain byte-level BPE models are supported")
    for token in spec["added_tokens"]:
        has_match_options = token["lstrip"] or token["rstrip"] or token["single_word"]
        is_normalized = token["normalized"] and spec["normalizer"]
        if (
            has_match_options
            or is_normalized
            or token["content"].lstrip()[:1].isalpha()
        ):
            raise ValueError(
                f"added token {token['content']!r} is not a literal marker"
            )


def _is_lowercase_layout(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        use_regex = last_step.get("use_regex", True)
        normalizer = spec["normalizer"] or {}
        if use_regex and not split_steps and not normalizer:
            return False
        if not use_regex and split_steps == [_LOWERCASE_PRE_TOKENIZER]:
            if normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS:
                return True
    raise ValueError(
        "the tokenizer's normaliser and splitter are not of a supported layout"
    )
