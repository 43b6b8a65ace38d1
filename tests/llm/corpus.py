"""Small test corpora. All words, including the toxic ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate and output column names of the operators, used to test for name collisions.
CONFLICTING_COLUMNS = """
    start end content version home share anchor first stretches added_ added_doc_id key label group
    digest bands pivot odds doc line number count score predicted n_tokens n_words token_ids
    removed_spans kept_text class_id item_ids toxic_spans removed_lines place range stack rule
""".split()

_SYLLABLES = "ka lo mi ren tu sha vel dor pi qué nax or üb sil".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with no accidentally repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, blank, non-ASCII and very long texts, a null id, and duplicate texts and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\x0b\x0c "),
        (903, "one"),
        (904, "日本語のテキスト 🙂 \x00 no\u00a0break İstanbul ǅ"),
        (905, generate_text(905, 40_000)),
        (906, "x" * 20_000),
        (907, generate_text(907, 60)),
        (907, generate_text(907, 60)),
        (908, generate_text(908, 60)),
        (-909, generate_text(908, 60)),
        (None, generate_text(908, 60)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows.

    The other document columns are null, and ``CONFLICTING_COLUMNS`` are added as extra columns.
    """
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns(
            {name: lit(None).cast(dtype) for name, dtype in null_column_types.items()}
        )
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def collect(result_df: DataFrame, *added_columns: str) -> list[tuple]:
    """Collect ``doc_id`` and ``added_columns``, asserting that the other columns are preserved."""
    rows = result_df.collect()
    assert len(result_df.columns) == len(set(result_df.columns))
    assert set(result_df.columns) == {
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
        *added_columns,
    }
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in added_columns
    )
    return [
        (row.doc_id, *(_to_python_value(row[name]) for name in added_columns))
        for row in rows
    ]


def _to_python_value(value):
    if isinstance(value, list):
        return [tuple(item) if isinstance(item, tuple) else item for item in value]
    return value
