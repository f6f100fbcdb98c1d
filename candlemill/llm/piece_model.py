"""Load and validate SentencePiece model files."""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Protobuf field numbers and enum values for model settings that the library doesn't expose.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """Model vocabulary and settings. ``pieces`` maps text pieces, with plain spaces, to ids."""

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    merges_pairs: bool
    adds_prefix: bool
    squeezes_spaces: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model with byte fallback. Unsupported features raise ``ValueError``."""
    processor = SentencePieceProcessor(model_file=path)
    fields = list(_iter_protobuf_fields(processor.serialized_model_proto()))
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields)[number]))
        for number in (_TRAINER, _NORMALISER)
    )
    piece_types = {
        dict(_iter_protobuf_fields(piece)).get(_PIECE_TYPE)
        for number, piece in fields
        if number == _PIECE
    }
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    feature_checks = {
        "a word or character model": model_type not in (_UNIGRAM, _BPE),
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "a character map": normaliser.get(_CHARACTER_MAP),
        "other spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": piece_types & {_USER_DEFINED, _UNUSED},
    }
    if unsupported := [name for name, present in feature_checks.items() if present]:
        raise ValueError(f"{path} is not supported: {', '.join(unsupported)}")

    ids = range(processor.get_piece_size())
    special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    text_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    return PieceModel(
        pieces={processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in text_ids},
        scores=[processor.get_score(i) for i in ids],
        byte_ids=[processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
        merges_pairs=model_type == _BPE,
        adds_prefix=bool(normaliser.get(_ADD_PREFIX, 1)),
        squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialised protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield field_number, (
            stream.read(fixed_size or read_varint()) if wire_type else read_varint()
        )
