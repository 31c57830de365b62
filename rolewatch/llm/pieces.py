"""SentencePiece encoding with byte offsets into the original text, and decoding.

Normalization is applied here, using the model's character map, so that offsets can be tracked. The
sentencepiece library is only used to tokenize the normalized text and to decode ids. No shuffle is required.
"""

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from rolewatch.llm.batches import Columns, to_list_array, from_list_array, map_texts
from rolewatch.llm.charmap import SPACE_MARK, CharacterMap, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceModel:
    """A serialized SentencePiece model. It is shipped with the tasks, so executors do not need the model file."""

    def __init__(self, serialized: bytes, name: str = "pieces"):
        proto = model_format.ModelProto.FromString(serialized)
        spec = proto.normalizer_spec
        types = proto.SentencePiece
        user_symbols = [
            entry.piece.encode()
            for entry in proto.pieces
            if entry.type == types.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self.serialized = serialized
        self.version = f"{name}@{hashlib.sha256(serialized).hexdigest()[:12]}"
        self.widths = np.array(
            [
                1 if entry.type == types.BYTE else len(entry.piece.encode())
                for entry in proto.pieces
            ]
        )
        self.normalizer = Normalizer(
            rules=CharacterMap(spec.precompiled_charsmap),
            protected=(
                re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None
            ),
            squeeze_spaces=spec.remove_extra_whitespaces,
            dummy_space=spec.add_dummy_prefix,
            dummy_is_suffix=proto.trainer_spec.treat_whitespace_as_suffix,
            space=SPACE_MARK if spec.escape_whitespaces else b" ",
        )
        # Fields appended to a serialized protobuf message override the earlier ones.
        noop_spec = {
            "precompiled_charsmap": b"",
            "add_dummy_prefix": False,
            "remove_extra_whitespaces": False,
        }
        self._no_normalization = model_format.ModelProto(
            normalizer_spec=noop_spec
        ).SerializeToString()

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls(model_path.read_bytes(), model_path.stem)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The ``SentencePieceProcessor`` for the unmodified model."""
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.serialized + self._no_normalization
        )

    def encode(
        self, text: bytes, begin_and_end: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a UTF-8 text and the byte offsets of all token boundaries in the original."""
        normalized, source_offsets = self.normalizer.normalize(text)
        segmenter = self._segmenter
        ids = np.array(segmenter.encode(normalized), np.int32)
        byte_lengths = self.widths[ids]
        if (ids == segmenter.unk_id()).any():
            byte_lengths = [
                len(piece.encode())
                for piece in segmenter.encode(normalized.decode(), out_type=str)
            ]
        offsets = source_offsets[np.append(0, np.cumsum(byte_lengths))]
        if begin_and_end and segmenter.bos_id() >= 0:
            ids = np.append(np.int32(segmenter.bos_id()), ids)
            offsets = np.append(np.int32(0), offsets)
        if begin_and_end and segmenter.eos_id() >= 0:
            ids = np.append(ids, np.int32(segmenter.eos_id()))
            offsets = np.append(offsets, np.int32(len(text)))
        return ids, offsets

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self.processor.decode(ids.tolist()) if len(ids) else ""


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    begin_and_end: bool = True,
    pack: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``ids`` and ``offsets``, keeping other columns unless their names collide.

    Token ``i`` spans the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]`` of the original text.
    If one character yields several tokens, the last gets its span and the others get empty spans. The BOS and
    EOS tokens cover whatever normalization trimmed. Null is encoded as an empty string and invalid UTF-8
    as U+FFFD. Duplicate rows are encoded independently. Texts are never truncated, and empty input gives an
    empty result.

    With ``pack``, ids and offsets are binary columns of little-endian unsigned 32-bit integers instead of arrays,
    matching the training shard format. ``round_trip`` adds a ``decoded`` column with the ids decoded back to text.
    """

    def to_column(arrays: Sequence[np.ndarray]) -> list[bytes] | pa.ListArray:
        return (
            [array.astype("<u4").tobytes() for array in arrays]
            if pack
            else to_list_array(arrays)
        )

    def encode_batch(texts: list[bytes]) -> Columns:
        ids, offsets = zip(
            *(model.encode(text, begin_and_end) for text in texts), strict=True
        )
        columns = [list(map(len, ids)), to_column(ids), to_column(offsets)]
        return [*columns, list(map(model.decode, ids))] if round_trip else columns

    data_type = "binary" if pack else "array<int>"
    output_schema = (
        f"n_tokens long, ids {data_type}, offsets {data_type}"
        + ", decoded string" * round_trip
    )
    return map_texts(
        docs.withColumn("text", F.make_valid_utf8("text")), encode_batch, output_schema
    )


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text. Null and empty arrays decode to an empty string."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(model.decode, from_list_array(batch)), pa.string())

    return decode(ids)
