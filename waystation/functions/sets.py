"""Hash-based set comparison that avoids collecting the elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def set_fingerprint(column: str) -> Column:
    """Aggregate a group's values into a 128-bit fingerprint. The values must be distinct."""
    hash_exprs = ", ".join(f"bit_xor(xxhash64({seed}, {column}))" for seed in (1, 2))
    return expr(f"struct({hash_exprs})")
