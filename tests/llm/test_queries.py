"""Test that each corpus job expressible in SQL returns the same rows as its reference query."""

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_df
from waystation.llm import queries
from waystation.llm.frames import count_words, normalise_whitespace

QUERIES_UNDER_TEST = [
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.quality_rule_verdicts,
    queries.exact_duplicates,
    queries.phrase_collocations,
]


@pytest.mark.parametrize("job", QUERIES_UNDER_TEST)
def test_job_matches_reference_sql(compiling_spark, sample_dir, job):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(queries.plain_sql(job))
        result_df = job(compiling_spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_whitespace_normalisation_and_word_count_match_python_split(spark):
    texts = [None, "", " ", "\n", "a", " a\tb \r\n c  d\x0b", "\x0cé\u00a0ő e\n"]
    words_by_text = [(text or "").encode().split() for text in texts]
    normalised = normalise_whitespace(col("text"))
    actual_df = make_df(spark, "text string", list(zip(texts))).select(
        normalised, count_words(normalised)
    )
    assert_same_rows(
        actual_df, [(b" ".join(words).decode(), len(words)) for words in words_by_text]
    )
