"""A SentencePiece BPE vocabulary as arrays, with a validity check for adjacent pieces.

BPE merges adjacent symbols, highest score first and leftmost on ties. Its output is the only
segmentation in which every piece is the BPE encoding of its own text and no merge would cross the
boundary between two pieces. This constrains only adjacent edges of the piece lattice, so the
segmentation can be found in a single pass over the lattice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for encoding and decoding, keyed by piece id.

    ``surfaces`` holds the bytes that each id decodes to, and ``reachable`` the ids that merging can
    produce. ``merges`` lists the mergeable id pairs, and ``merge_ranks`` their ranks. For each step
    of merging a piece's own text, ``step_ranks`` holds the rank of the next merge, and ``leftmost``
    and ``rightmost`` hold the first and last symbols.
    """

    surfaces: pa.Array
    reachable: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    merges: np.ndarray
    merge_ranks: np.ndarray
    step_ranks: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray

    @classmethod
    def from_proto(cls, proto: bytes) -> PieceModel:
        """Build the lookup tables from a serialised SentencePiece model."""
        model = SentencePieceProcessor(model_proto=proto)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model must have byte fallback")
        size = model.get_piece_size()
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        ids = {
            model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in range(size)
            if not any(check(piece) for check in special_checks)
        }
        scores = np.array([model.get_score(piece) for piece in ids.values()])
        ranks = dict(zip(ids, np.unique(-scores, return_inverse=True)[1].tolist()))

        surfaces = {piece: text.encode() for text, piece in ids.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        merges = sorted(
            (ids[text[:split]] * size + ids[text[split:]], rank)
            for text, rank in ranks.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        pairs, pair_ranks = np.array([*merges, (size * size, _NO_MERGE_RANK)]).T.copy()

        histories = {piece: _merge_steps(text, ranks) for text, piece in ids.items()}
        steps = np.array(
            [
                (piece, step, rank, ids[left], ids[right])
                for piece, history in histories.items()
                for step, (rank, left, right) in enumerate(history)
            ]
        ).T
        tables = np.full((3, size, steps[1].max() + 1), model.unk_id(), np.int32)
        tables[0] = _NO_MERGE_RANK
        tables[:, steps[0], steps[1]] = steps[2:]
        return cls(
            pa.array(
                [surfaces.get(piece, b"") for piece in range(size)], pa.large_binary()
            ),
            np.array(
                [piece for piece, history in histories.items() if history], np.int32
            ),
            np.array(byte_ids, np.int32),
            model.unk_id(),
            pairs,
            pair_ranks,
            *tables,
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces.

        Replays the merges of both pieces in rank order, checking for a merge across the boundary.
        """
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        n_steps = self.step_ranks.shape[1]
        left = left.astype(np.int64) * n_steps
        right = right.astype(np.int64) * n_steps
        while len(active):
            left_rank = self.step_ranks.take(left)
            right_rank = self.step_ranks.take(right)
            boundary_pair = self.rightmost.take(left) * np.int64(len(self.surfaces))
            boundary_pair += self.leftmost.take(right)
            idx = np.searchsorted(self.merges, boundary_pair)
            boundary_rank = np.where(
                self.merges[idx] == boundary_pair, self.merge_ranks[idx], _NO_MERGE_RANK
            )
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[active[merged]] = False
            pending = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left = (left + (left_rank <= right_rank))[pending]
            right = (right + (left_rank > right_rank))[pending]
            active = active[pending]
        return is_valid


def _merge_steps(text: str, ranks: dict[str, int]) -> list[tuple[int, str, str]]:
    """Return the next merge rank and the first and last symbols at each BPE step.

    The result is empty if the text does not merge into a single piece.
    """
    symbols, steps = list(text), []
    while len(symbols) > 1:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK)
            for left, right in zip(symbols, symbols[1:])
        ]
        best = pair_ranks.index(min(pair_ranks))
        if pair_ranks[best] == _NO_MERGE_RANK:
            return []
        steps.append((pair_ranks[best], symbols[0], symbols[-1]))
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return [*steps, (_NO_MERGE_RANK, text, text)]
