"""A pair of tokenizers that encode the same bytes, used for token alignment."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickloom.llm.ragged import from_byte_buffer, to_byte_buffer
from tickloom.llm.tokenizer import Tokenizer

# SentencePiece's whitespace marker.
_METASPACE = "▁"


class SentencePieceTokenizer:
    """Adapts a SentencePiece BPE model that adds a leading space to the ``Tokenizer`` interface."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        spans_words = any(
            re.search(f"[^{_METASPACE}]{_METASPACE}", piece) for piece in pieces
        )
        if spans_words or not self._model.encode("a", out_type=str)[0].startswith(
            _METASPACE
        ):
            raise ValueError("the model must add a leading space, and keep words apart")
        self.spellings = pa.array(
            map(self._spelling, range(len(pieces)), pieces), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, treating its leading space as the one the model adds.

        Pieces never cross word boundaries, so each distinct word is encoded only once.
        """
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[1:-2] = ~is_space[:-2] & is_space[1:-1] & ~is_space[2:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        stripped_words = [word[1:] for word in words.dictionary.to_pylist()]
        ids_by_word = pa.array(
            self._model.encode(stripped_words, num_threads=1), pa.list_(pa.int32())
        )
        ids = ids_by_word.take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def _spelling(self, token_id: int, piece: str) -> bytes:
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_METASPACE, " ").encode()


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers ``a`` and ``b``. A pair of their ids is encoded as ``a_id * stride + b_id``."""

    a: Tokenizer | SentencePieceTokenizer
    b: Tokenizer | SentencePieceTokenizer

    @classmethod
    def load(cls, a_path: str, b_path: str) -> "TokenizerPair":
        """Load two tokenizers, each from a byte-level BPE JSON file or a SentencePiece ``.model``.

        Both treat special token strings as plain text.
        """
        return cls(_load_tokenizer(Path(a_path)), _load_tokenizer(Path(b_path)))

    @property
    def stride(self) -> int:
        return 1 << 4 * self.code_type.itemsize

    @property
    def code_type(self) -> np.dtype:
        fits_two_bytes = max(len(self.a.spellings), len(self.b.spellings)) <= 1 << 16
        return np.dtype("<u4" if fits_two_bytes else "<u8")


def _load_tokenizer(path: Path) -> Tokenizer | SentencePieceTokenizer:
    if path.suffix == ".model":
        return SentencePieceTokenizer(path.read_bytes())
    return Tokenizer(json.dumps(json.loads(path.read_bytes()) | {"added_tokens": []}))
