"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

import numpy as np

# A code and its offset within a byte must fit in the 32 bits that the decoder reads at once.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's optimal code length, limited to ``max_bits``; unused symbols get 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)

    levels, weights = [], leaves[:0]
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code: codes are assigned by length, then symbol, so lengths fully define them."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        padding_bits = self._bits - lengths[symbols].astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (
            np.cumsum(1 << padding_bits) - (1 << padding_bits)
        ) >> padding_bits
        # Lookup table from the next ``_bits`` bits to the symbol and its code length.
        self._table = np.repeat(
            (symbols << 5 | lengths[symbols]).astype(np.uint32), 1 << padding_bits
        )

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of every ``block_size``-th symbol."""
        lengths = self._lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Align each code in a 64-bit window that begins at the 32-bit word holding its first bit.
        aligned = self.codes[symbols] << (64 - (starts & 31) - lengths)
        word_idx = starts >> 5
        merged = np.add.reduceat(
            aligned, np.flatnonzero(np.append(True, word_idx[1:] != word_idx[:-1]))
        )
        stream = np.zeros(len(merged) + 1, ">u4")
        stream[:-1] = merged >> 32
        stream[1:] |= merged.astype(np.uint32)
        return stream.tobytes()[: (int(ends[-1]) + 7) // 8], starts[
            ::block_size
        ].astype(np.int64)

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ``block_size`` symbols per checkpoint; symbols past the end are undefined.

        Blocks are independent, so one vectorized table lookup advances all of them.
        """
        padded = bitstream + bytes(4)
        windows = np.ndarray(len(bitstream) + 1, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        offsets = np.array(checkpoints, np.int64)
        entries = np.empty((block_size, len(offsets)), np.uint32)
        mask = (1 << self._bits) - 1
        unused_bits = 32 - self._bits
        for entry in entries:
            lookahead = windows.take(offsets >> 3, mode="clip") >> (
                unused_bits - (offsets & 7)
            )
            self._table.take(lookahead & mask, mode="clip", out=entry)
            offsets += entry & 31
        return entries.T >> 5
