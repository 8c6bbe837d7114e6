"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Every level but the last
has a continuation bitmap marking the values that have more chunks. A value's index in the next
level is its rank, the number of set bits before its own. A rank directory of cumulative counts
answers that query by reading a single bitmap block.

Binary layout (little-endian): the number of levels, each level's width and length, and then each
level's packed chunks, bitmap and rank directory. See Brisaboa, Ladra and Navarro, "DACs:
Bringing direct access to variable-length codes" (2013).
"""

from __future__ import annotations

from typing import BinaryIO, NamedTuple

import numpy as np

BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8
# Per-chunk overhead of the bitmap and the rank directory, in bits.
_FLAG_BITS = 1 + 32 / BLOCK_BITS


def choose_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of `values`."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_plans = {n_bits: (0.0, [])}
    for low_bit in reversed(range(n_bits)):
        n_values = np.count_nonzero(values >= 1 << low_bit) if low_bit else len(values)
        best_plans[low_bit] = min(
            (
                n_values * (high_bit - low_bit + _FLAG_BITS * (high_bit < n_bits))
                + cost,
                [high_bit - low_bit, *widths],
            )
            for high_bit, (cost, widths) in best_plans.items()
        )
    return best_plans[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned 32-bit values. `widths` defaults to the result of `choose_chunk_widths`."""
    widths = widths or choose_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            blocks = np.pad(bitmap, (0, -len(bitmap) % _BLOCK_BYTES)).reshape(
                -1, _BLOCK_BYTES
            )
            popcounts = np.bitwise_count(blocks.view("<u8")).sum(axis=1)
            sections += [
                blocks.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            ]
            values = values.compress(has_next_chunk) >> np.uint32(width)
    return b"".join([np.array(header, "<u8").tobytes(), *sections])


class _Level(NamedTuple):
    """A level's chunk width and the byte offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class Reader:
    """Random-access reader for codes at `offset` in an open file. Reads only the required bytes."""

    def __init__(self, source: BinaryIO, offset: int = 0):
        self._source, self._levels = source, []
        n_levels = int(self._fetch(offset, 8).view("<u8")[0])
        level_headers = (
            self._fetch(offset + 8, 16 * n_levels).view("<u8").reshape(-1, 2).tolist()
        )
        self._length = level_headers[0][1]
        offset = offset + 8 + 16 * n_levels
        for width, length in level_headers:
            bitmap_offset = offset + width * -(-length // 8)
            n_blocks = -(-length // BLOCK_BITS)
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + _BLOCK_BYTES * n_blocks,
                )
            )
            offset = self._levels[-1].directory + 4 * n_blocks

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Decode `count` values from index `start`, using one rank query per level."""
        if not 0 <= start <= start + count <= self._length:
            raise IndexError(
                f"{count} values from {start} are not among {self._length}"
            )
        return self._read_level(0, start, count)

    def _read_level(self, depth: int, start: int, count: int) -> np.ndarray:
        level, (group, group_offset) = self._levels[depth], divmod(start, 8)
        n_groups = -(-(group_offset + count) // 8)
        value_slice = slice(group_offset, group_offset + count)
        packed = self._fetch(level.chunks + group * level.width, n_groups * level.width)
        values = _unpack_bits(packed, level.width)[value_slice]
        if depth + 1 < len(self._levels):
            flags = np.unpackbits(
                self._fetch(level.bitmap + group, n_groups), bitorder="little"
            )
            if len(continued_indices := np.flatnonzero(flags[value_slice].view(bool))):
                high_bits = self._read_level(
                    depth + 1, self._rank(level, start), len(continued_indices)
                )
                values[continued_indices] |= high_bits << np.uint32(level.width)
        return values

    def _rank(self, level: _Level, position: int) -> int:
        """Count the set bits before `position` in the level's continuation bitmap."""
        block, n_bits = divmod(position, BLOCK_BITS)
        block_rank = int(self._fetch(level.directory + 4 * block, 4).view("<u4")[0])
        flags = self._fetch(level.bitmap + _BLOCK_BYTES * block, _BLOCK_BYTES)
        return (
            block_rank
            + (int.from_bytes(flags, "little") & ((1 << n_bits) - 1)).bit_count()
        )

    def _fetch(self, offset: int, length: int) -> np.ndarray:
        self._source.seek(offset)
        data = self._source.read(length)
        if len(data) < length:
            raise OSError("the codes end early")
        return np.frombuffer(data, np.uint8)


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight `width`-bit chunks into `width` bytes."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros((len(groups), -(-width // 8)), "<u8")
    for slot in range(8):
        (word, shift), column = divmod(slot * width, 64), groups[:, slot].astype(
            np.uint64
        )
        words[:, word] |= column << shift
        if shift + width > 64:
            words[:, word + 1] |= column >> (64 - shift)
    return words.view(np.uint8)[:, :width].tobytes()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((len(packed) // width, -(-width // 8)), "<u8")
    words.view(np.uint8)[:, :width] = packed.reshape(-1, width)
    groups = np.empty((len(words), 8), "<u4")
    for slot in range(8):
        word, shift = divmod(slot * width, 64)
        column = words[:, word] >> shift
        if shift + width > 64:
            column |= words[:, word + 1] << (64 - shift)
        groups[:, slot] = column & ((1 << width) - 1)
    return groups.ravel()
