"""Deterministic train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_held_out(id_col: str) -> Column:
    """Return whether the id ends in 0 or 5, which deterministically selects about 20% of ids."""
    return expr(f"right({id_col}, 1) IN ('0', '5')")
