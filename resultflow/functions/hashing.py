"""Order-free signatures of value collections as sums of 64-bit hashes.

A sum of 64-bit hashes overflows a long, and a wide decimal sum is slow.  Each
hash is therefore cut into two 32-bit pieces, and each piece is summed as a
plain long: exact and free of overflow up to 2^31 summed values, more than a file
has line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BITS = 32
PIECES = 2


def hash_pieces(h: Column) -> list[Column]:
    """The two 32-bit pieces of a 64-bit hash, lowest first (null stays null)."""
    mask = F.lit((1 << PIECE_BITS) - 1).cast("bigint")
    return [F.shiftrightunsigned(h, PIECE_BITS * k).bitwiseAND(mask) for k in range(PIECES)]


def piece_sums(h: Column, name: str) -> list[Column]:
    """Aggregations summing the pieces of ``h``, named ``name_0`` and ``name_1``."""
    return [F.sum(p).alias(f"{name}_{k}") for k, p in enumerate(hash_pieces(h))]
