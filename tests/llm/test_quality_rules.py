"""Test text statistics and frequent-line removal against reference and hand-computed results."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql.functions import col, expr, when

from tests.llm.corpus import collect, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows
from waystation.llm import queries
from waystation.llm.quality_rules import (
    add_text_statistics,
    apply_quality_rules,
    remove_frequent_lines,
)

STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_statistics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_statistics_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c d b c d",
        "<a>\n\n \n<a>\n\n \n<a>\r\n<a>",
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}",
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}",
        generate_text(3, 49),
        generate_text(3, 50),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = collect(add_text_statistics(make_documents_df(spark, rows)), *STAT_COLUMNS)
    assert_same_rows(
        actual, [(doc_id, *expected_statistics(text or "")) for doc_id, text in rows]
    )


def test_lines_are_counted_once_per_document_and_host(spark):
    cases = [
        (
            1,
            "Page 1 | Home\nmy own long story\n--",
            [0],
            "my own long story\n--",
            False,
        ),
        (2, "hi\npage 22, HOME\n--\nPage 3 home", [1, 3], "hi\n--", True),
        (None, "page 4 home", [0], "", True),
        (3, "twice\ntwice\n--", [], "twice\ntwice\n--", False),
        (3, "twice\ntwice\n--", [], "twice\ntwice\n--", False),
        (4, "twice", [], "twice", False),
        (5, None, [], None, False),
        (6, "", [], "", False),
        (100, "page 5 home", [], "page 5 home", False),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    cleaned_df = remove_frequent_lines(
        docs_df, when(col("doc_id") == 100, "other"), max_docs=2
    )
    actual = collect(cleaned_df, "removed_lines", "kept_text", "depleted", "share_left")
    assert_same_rows(
        [row[:-1] for row in actual], [(case[0], *case[2:]) for case in cases]
    )
    assert {row[0]: row[-1] for row in actual}[1] == 19 / 32


def test_duplicates_get_same_verdict_regardless_of_host_size(spark):
    article = f"{generate_text(1, 100)}\n{generate_text(2, 100)}"
    rows = []
    for host, n_filler_docs in enumerate([100, 5000]):
        texts = [article] * 11 + [
            f"{generate_text(3, 200)}\n{generate_text(n, 5)}" for n in range(10, 21)
        ]
        texts += [generate_text(n, 6) for n in range(100, 100 + n_filler_docs)]
        rows += enumerate(texts, 10_000 * host)
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, rows), expr("doc_id DIV 10000")
    )
    expected_ids = [(first_id + n,) for first_id in (0, 10_000) for n in range(11)]
    assert_same_rows(verdicts_df.filter("kept").select("doc_id"), expected_ids)


def test_frequent_line_removal_matches_reference_on_random_hosts(spark):
    def normalise_line(line):
        return " ".join(re.findall(r"[^\W_]+", re.sub(r"\d+", "0", line.lower())))

    rng = random.Random(0)
    line_pool = [generate_text(n, 1 + n % 9) for n in range(40)] + ["", "--"]
    transforms = (
        str,
        str.upper,
        "{}!".format,
        lambda line: f"{line} {rng.randrange(99)}",
    )
    pages = [rng.choices(line_pool, k=rng.randint(1, 5)) for _ in range(150)]
    texts = ["\n".join(rng.choice(transforms)(line) for line in page) for page in pages]
    rows = list(enumerate(rng.choices(texts, k=400)))
    distinct_docs = {(doc_id.bit_length(), text) for doc_id, text in rows}
    counts = Counter(
        (host, key)
        for host, text in distinct_docs
        for key in set(map(normalise_line, text.split("\n")))
    )
    expected = []
    for doc_id, text in rows:
        lines, host = text.split("\n"), doc_id.bit_length()
        removed_indices = [
            n
            for n, line in enumerate(lines)
            if normalise_line(line) and counts[host, normalise_line(line)] > 3
        ]
        kept_lines = [line for n, line in enumerate(lines) if n not in removed_indices]
        kept_ratio = (
            len("".join(kept_lines)) / len("".join(lines)) if removed_indices else 1.0
        )
        expected.append(
            (
                doc_id,
                removed_indices,
                "\n".join(kept_lines),
                kept_ratio < 0.5,
                kept_ratio,
            )
        )
    assert 50 < sum(row[3] for row in expected) < 350
    host = expr("IF(doc_id = 0, NULL, length(bin(doc_id)))")
    cleaned_df = remove_frequent_lines(make_documents_df(spark, rows), host, max_docs=3)
    actual = collect(cleaned_df, "removed_lines", "kept_text", "depleted", "share_left")
    assert_same_rows(actual, expected)


def test_removes_footers_but_keeps_duplicate_texts_on_large_host(spark, tmp_path):
    # Synthetic pages. No line appears in more than 0.5% of them.
    with_footer = [f"{generate_text(n, 20)}\nAll rights reserved" for n in range(11)]
    with_signoff = [f"{generate_text(n, 20)}\nKind regards" for n in range(11, 21)]
    duplicates = [f"{generate_text(21, 20)}\n{generate_text(22, 20)}"] * 12
    texts = (
        with_footer
        + with_signoff
        + with_signoff[:2]
        + duplicates
        + [generate_text(n, 8) for n in range(100, 3100)]
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    actual = collect(
        remove_frequent_lines(docs_df),
        "removed_lines",
        "kept_text",
        "depleted",
        "share_left",
    )
    expected = [(n, [1], generate_text(n, 20), False) for n in range(11)]
    expected += [(n, [], text, False) for n, text in enumerate(texts) if n >= 11]
    assert_same_rows([row[:-1] for row in actual], expected)

    docs_df.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        sql_rows = conn.sql(queries.plain_sql(queries.quality_rule_verdicts)).fetchall()
    assert_same_rows(queries.quality_rule_verdicts(spark, str(tmp_path)), sql_rows)


def test_rejects_documents_failing_statistics_or_frequent_line_rules(spark):
    boilerplate_rows = [
        (n, f"{generate_text(n + 1, 100 if n else 20)}\n{generate_text(0, 60)}")
        for n in range(11)
    ]
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, boilerplate_rows + edge_case_rows())
    )
    expected_ids = [*range(1, 11), 905, 907, 907, 908, -909, None]
    assert_same_rows(
        verdicts_df.filter("kept").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
