"""Parse a SentencePiece model file into its vocabulary, normaliser and id-to-text mapping."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgermart.llm.kernels.arrays import to_binary_array, get_bytes_and_offsets

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """The piece types, numbered as in the file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Normaliser:
    """SentencePiece text normaliser: a deterministic, unweighted transducer with one output per input.

    ``rules`` is the model's precompiled character map: a double-array trie of byte sequences, followed
    by their replacements. The longest match is replaced. The output uses plain spaces for ``SPACE_MARK``.
    """

    rules: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    def __call__(self, text: str) -> bytes:
        output = self._rewrite(text.encode()) if self.rules else text.encode()
        if self.squeezes_spaces:
            output = re.sub(b" +", b" ", output).lstrip(b" ")
        output = (b" " if self.adds_prefix and text else b"") + output.replace(
            SPACE_MARK.encode(), b" "
        )
        return output.rstrip(b" ") if self.squeezes_spaces else output

    @cached_property
    def _trie(self) -> tuple[list[int], list[int], bytes]:
        """The double-array units, the base offset of each unit's children, and the replacement strings."""
        (size,) = struct.unpack_from("<I", self.rules)
        units = np.frombuffer(self.rules, "<u4", size // 4, 4).astype(np.int64)
        children = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
        return units.tolist(), children.tolist(), self.rules[4 + size :]

    def _rewrite(self, text: bytes) -> bytes:
        units, children, replacements = self._trie
        output, start = bytearray(), 0
        while start < len(text):
            state = 0
            end = start + 1
            replacement = text[start : start + 1]
            for position in range(start, len(text)):
                state = children[state] ^ text[position]
                if units[state] & 0x800000FF != text[position]:
                    break
                if units[state] & 0x100:
                    offset = units[children[state]] & 0x7FFFFFFF
                    end = position + 1
                    replacement = replacements[offset : replacements.index(0, offset)]
            output += replacement
            start = end
        return bytes(output)


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces`` maps each normal piece's text, with plain spaces, to its id."""

    pieces: dict[str, int]
    scores: np.ndarray
    is_bpe: bool
    byte_ids: np.ndarray
    unknown_id: int
    normaliser: Normaliser
    surfaces: pa.Array

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Read a unigram or BPE model with byte fallback. The numbers are the fields of its protocol buffer."""
        fields = list(_iter_proto_fields(content))
        trainer, normaliser = (
            dict(_iter_proto_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        entries = [
            dict(_iter_proto_fields(value)) for number, value in fields if number == 1
        ]
        texts = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        types = [PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries]
        model_type = trainer.get(3, 1)
        has_byte_fallback = trainer.get(35)
        space_as_suffix = trainer.get(24)
        if model_type not in (1, 2) or not has_byte_fallback:
            raise ValueError(
                "the model must be a unigram or BPE model with byte fallback"
            )
        if (
            space_as_suffix
            or not normaliser.get(5, True)
            or {PieceType.USER_DEFINED, PieceType.UNUSED} & set(types)
        ):
            raise ValueError(
                "the model must mark spaces before words, and have no user-defined or unused pieces"
            )

        special = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: trainer.get(44, " ⁇ ".encode()),
        }
        surfaces = [
            (
                bytes.fromhex(text[3:5])
                if piece_type is PieceType.BYTE
                else special.get(piece_type, text.encode())
            )
            for text, piece_type in zip(texts, types)
        ]
        return cls(
            pieces={
                text: piece_id
                for piece_id, text in enumerate(texts)
                if types[piece_id] is PieceType.NORMAL
            },
            scores=np.frombuffer(
                b"".join(entry.get(2, bytes(4)) for entry in entries), "<f4"
            ).astype(float),
            is_bpe=model_type == 2,
            byte_ids=np.array(
                [texts.index(f"<0x{value:02X}>") for value in range(256)], np.int32
            ),
            unknown_id=types.index(PieceType.UNKNOWN),
            normaliser=Normaliser(
                normaliser.get(2, b""),
                bool(normaliser.get(3, 1)),
                bool(normaliser.get(4, 1)),
            ),
            surfaces=pa.array(surfaces, pa.large_binary()),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, stripping the leading space added by the normaliser."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data, piece_offsets = get_bytes_and_offsets(self.surfaces.take(valid_ids))
        prefix = b" " if self.normaliser.adds_prefix else b""
        raw_texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        return [
            text.removeprefix(prefix).decode(errors="replace") for text in raw_texts
        ]


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value, shift = 0, 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + size]
            position += size
