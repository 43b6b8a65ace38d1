"""Test the corpus pipeline end to end, with one injected test case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, make_df
from waystation.llm.piece_model import load_piece_model
from waystation.llm.sentence_pieces import decode
from waystation.llm.tables import DOCUMENT_COLUMNS

BENCHMARK_QUESTION = generate_text(700, 15)


def generate_corrupted_text(seed):
    """Return synthetic low-quality text with symbols inserted between words."""
    return generate_text(seed, 80).replace(" ", "### ")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 100)) for n in range(150)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    clean_rows = [(n, generate_text(n, 60 + 2 * n)) for n in range(100)]
    injected_rows = [
        *((n, generate_corrupted_text(n)) for n in range(100, 160)),
        (200, clean_rows[1][1]),
        (201, clean_rows[50][1] + " lo"),
        (202, f"{generate_text(202, 90)}\n{generate_text(60, 55)}"),
        (203, generate_text(70, 60)),
        (204, f"{generate_text(204, 90)} {BENCHMARK_QUESTION}"),
        (205, None),
        clean_rows[2],
    ]
    make_documents_df(spark, clean_rows + injected_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert encoded_df.filter("NOT round_trips").isEmpty()
    decoded_df = decode(encoded_df, load_piece_model()).select("doc_id", "text")
    assert_same_rows(decoded_df, [*clean_rows, (202, f"{generate_text(202, 90)}\n")])


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", [900, 901, 902]),
        ("minhash_near_dedup", [907, 908]),
        ("substring_dedup", [908]),
        ("benchmark_decontamination", []),
        ("sentencepiece_encoding", []),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    expected_ids = [row[:1] for row in edge_case_rows()]
    for doc_id in dropped:
        expected_ids.remove((doc_id,))
    result_df = stage(spark, make_documents_df(spark, edge_case_rows()), data_dir)
    assert (
        result_df.columns == DOCUMENT_COLUMNS or stage is corpus_pipeline.encode_pieces
    )
    assert_same_rows([(row.doc_id,) for row in result_df.collect()], expected_ids)
    assert stage(spark, make_documents_df(spark, []), data_dir).collect() == []
