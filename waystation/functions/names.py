"""Search keys for matching names regardless of accents, case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def normalize_name(column: str) -> Column:
    """Decompose to NFD, strip combining marks, trim Unicode whitespace and convert to lowercase.

    Letters without a decomposition (ø, ł, ß), inner spaces and punctuation are preserved.

    Spark SQL has no built-in Unicode decomposition, so this calls the ICU library that ships with
    Spark. Spark allows such calls in projections and filters: select the key, then join on it.
    """
    decomposed = (
        f"java_method('com.ibm.icu.text.Normalizer', 'decompose', {column}, false)"
    )
    unaccented = rf"regexp_replace({decomposed}, r'\p{{Mn}}', '')"
    trimmed = f"regexp_replace({unaccented}, r'{_TRIM_PATTERN}', '')"
    # After stripping combining marks, "I" is the only letter with a locale-dependent lowercase.
    lowercased = f"java_method('com.ibm.icu.lang.UCharacter', 'toLowerCase', replace({trimmed}, 'I', 'i'))"
    return expr(f"CASE WHEN {column} IS NOT NULL THEN {lowercased} END")
