"""An array-backed SentencePiece vocabulary: piece bytes, log-probabilities and a lookup trie."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# Sentinel byte. It never occurs in valid UTF-8, so no piece in the trie contains it.
_BARRIER = 0xFF


@dataclass(frozen=True)
class PieceTrie:
    """A double-array trie. Slot `base[node] + byte` is a child if `parent[slot] == node`."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, int]) -> PieceTrie:
        transitions: dict[bytes, set[int]] = {}
        for piece_bytes in pieces:
            for length, byte in enumerate(piece_bytes):
                transitions.setdefault(piece_bytes[:length], set()).add(byte)
        slots, bases, next_slot = {b"": 0}, {}, 256
        for prefix, next_bytes in transitions.items():
            bases[prefix] = next_slot - min(next_bytes)
            slots |= {
                prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes
            }
            next_slot = bases[prefix] + max(next_bytes) + 1
        trie = cls(
            *(
                np.full(next_slot + 256, fill_value, np.int32)
                for fill_value in (0, -1, -1)
            )
        )
        for prefix, slot in slots.items():
            trie.base[slot] = bases.get(prefix, 0)
            trie.parent[slot] = slots[prefix[:-1]] if prefix else -1
            trie.piece[slot] = pieces.get(prefix, -1)
        return trie

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield `(length, starts, piece_ids)` per length, skipping matches that cross an offset."""
        delimited = np.append(data, np.uint8(_BARRIER))
        delimited[offsets] = _BARRIER
        starts = np.arange(len(data))
        nodes = np.int32(0)
        next_bytes = data
        length = 0
        while len(starts):
            slots = self.base.take(nodes) + next_bytes
            active = np.flatnonzero(self.parent.take(slots) == nodes)
            starts = starts.take(active)
            nodes = slots.take(active)
            length = length + 1
            piece_ids = self.piece.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, starts.take(matched), piece_ids.take(matched)
            next_bytes = delimited.take(starts + length)


@dataclass(frozen=True)
class Vocabulary:
    """Model data needed for encoding and decoding. Arrays are indexed by piece ID."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    unknown: int
    leading_space: bool
    trie: PieceTrie

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a model file. Byte fallback is required, since encoding would be lossy without it.

        Unigram model scores are log-probabilities. BPE scores are only merge ranks, so piece
        probabilities are derived from those ranks using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, byte_pieces.tolist())):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_by_id = {
            piece_id: model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        bytes_by_id = {piece_id: text.encode() for piece_id, text in text_by_id.items()}
        trie = PieceTrie.of(
            {piece_bytes: piece_id for piece_id, piece_bytes in bytes_by_id.items()}
        )
        bytes_by_id |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(byte_pieces.tolist())
        }
        bytes_by_id[model.unk_id()] = REPLACEMENT

        scores = np.array([model.get_score(piece_id) for piece_id in text_by_id])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(piece_ids), scores.min())
        log_probabilities[list(text_by_id)] = scores
        return cls(
            pa.array(
                [bytes_by_id.get(piece_id, b"") for piece_id in piece_ids],
                pa.large_binary(),
            ),
            log_probabilities,
            np.array(
                [len(text_by_id.get(piece_id, "")) == 1 for piece_id in piece_ids]
            ),
            byte_pieces.astype(np.int32),
            model.unk_id(),
            model.encode("a", out_type=str)[0].startswith(WORD_BOUNDARY_MARKER),
            trie,
        )
