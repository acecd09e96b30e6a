"""A common interface for tokenizers from the ``tokenizers`` and ``sentencepiece`` libraries."""

import os
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers

# Maximum number of characters whose normalisation can change when a text is split.
_NORMALISER_CONTEXT = 32


class Tokens(NamedTuple):
    """Token ``ids``, their character offsets (``starts``), and a mask (``opens``) marking the first
    token of each segment that the tokenizer encodes independently of its neighbours."""

    ids: np.ndarray
    starts: np.ndarray
    opens: np.ndarray


class PretokenizedEncoder:
    """Encoder for a Hugging Face ``.json`` tokenizer. Its pre-tokenizer defines the segment boundaries."""

    def __init__(self, model_bytes: bytes):
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = max(
            [_NORMALISER_CONTEXT, *(len(token.content) for token in added_tokens)]
        )

    def counts(self, texts: list[str]) -> list[int]:
        return [
            len(encoded)
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def tokens(self, text: str) -> Tokens:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        return Tokens(
            np.array(encoded.ids, np.int32),
            starts,
            np.diff(encoded.word_ids, prepend=-1) != 0,
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece ``.model`` tokenizer. Segment boundaries fall between characters
    that are never adjacent in any vocabulary piece."""

    margin = _NORMALISER_CONTEXT

    def __init__(self, model_bytes: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )
        self._spelled = {
            piece_id: model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_byte(piece_id)
                or model.is_unknown(piece_id)
                or model.is_control(piece_id)
            )
        }
        self._joinable = {
            pair for piece in self._spelled.values() for pair in pairwise(piece)
        }

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self._model.encode(text)) for text in texts]

    def tokens(self, text: str) -> Tokens:
        encoded = self._model.encode(text, out_type="offset_mapping")
        piece_pairs = pairwise([None, *map(self._spelled.get, encoded["ids"])])
        is_segment_start = [
            bool(left and right) and (left[-1], right[0]) not in self._joinable
            for left, right in piece_pairs
        ]
        starts = [start for start, _ in encoded["offsets"]]
        return Tokens(
            np.array(encoded["ids"], np.int32),
            np.array(starts, np.int64),
            np.array(is_segment_start, bool),
        )


Encoder = PretokenizedEncoder | SentencePieceEncoder


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file, for shipping to executors that have no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file, resolving ``path`` against ``$TOKENIZER_DIR`` if it does not exist as given."""
        file = (
            Path(path)
            if Path(path).exists()
            else Path(os.environ.get("TOKENIZER_DIR", "."), path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer is a .json or .model file, not {path}")
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> Encoder:
        return (
            PretokenizedEncoder if self.suffix == ".json" else SentencePieceEncoder
        )(self.content)
