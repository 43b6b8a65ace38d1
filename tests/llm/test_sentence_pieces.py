"""Test encoding against the SentencePiece library, round-trip decoding, and token counts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import collect, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows
from waystation.llm import queries
from waystation.llm.piece_model import load_piece_model
from waystation.llm.sentence_pieces import decode, encode, encoded_length
from waystation.llm.token_counts import length_histogram, length_profile


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    st.lists(st.text() | st.text(" ▁=-_aein.\n", max_size=80), min_size=1, max_size=20)
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]
    assert model.decode(ids, stretch_ids=7) == model.decode(ids)


@settings(deadline=None, derandomize=True, max_examples=60)
@given(st.text() | st.text(" ▁=-_aeiné.\n", max_size=80), st.integers(1, 12))
@example(generate_text(1, 60) + "  ▁the▁end 🙂", 9)
def test_chunked_encoding_matches_sentencepiece(model, library, text, chunk_size):
    assert model.encode(pa.array([text]), chunk_size).to_pylist() == library.encode(
        [text]
    )


def test_encoding_matches_sentencepiece_on_documents_and_full_vocabulary(
    model, library, sample_dir
):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    random.Random(0).shuffle(pieces)
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        "".join(pieces[start : start + 50]) for start in range(0, len(pieces), 50)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(model_file, tmp_path):
    # Reuse the BPE vocabulary with synthetic scores.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(2, 12)
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [generate_text(seed, 8) for seed in range(50)] + [
        "internationalization 🙂𝔘 x",
        "",
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert load_piece_model(path).encode(pa.array(texts)).to_pylist() == expected

    proto.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        load_piece_model(path)


@pytest.mark.parametrize(
    "given_rows", [edge_case_rows() + [(1, "a▁b")], []], ids=["odd", "empty"]
)
def test_dataframe_encode_decode_round_trip(spark, model, library, given_rows):
    encoded_df = encode(make_documents_df(spark, given_rows), model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in given_rows]
    assert_same_rows(
        collect(encoded_df, "token_ids", "n_tokens", "round_trips"),
        [(doc_id, ids, len(ids), doc_id != 1) for doc_id, ids in expected],
    )
    assert_same_rows(
        decode(encoded_df.drop("text"), model).select("doc_id", "text"),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in given_rows],
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([1, word_id, 2], "word"),
        ([lead_byte_id], "\ufffd"),
        ([None, 10**6], "⁇  ⁇ "),
    ]
    decoded_df = decode(
        spark.createDataFrame(cases, "token_ids array<int>, wanted string"), model
    )
    assert all(text == expected for _, expected, text in rows(decoded_df))


@pytest.mark.parametrize("n_rows", [0, 200])
def test_length_profile_matches_reference(spark, model, library, n_rows):
    input_rows = (
        edge_case_rows() + [(n, generate_text(n, n % 17)) for n in range(200)]
    )[:n_rows]
    lengths = sorted(len(library.encode(text or "")) for _, text in input_rows)
    histogram = length_histogram(
        make_documents_df(spark, input_rows), encoded_length("text", model)
    )
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
            sum(length <= limit for length in lengths) / n_rows if n_rows else None,
            [
                p
                for p in range(1, 101)
                if n_rows and lengths[-(-p * n_rows // 100) - 1] == limit
            ],
            n_rows,
            sum(lengths),
        )
        for limit in {0, 10, 5000, 10**7, *lengths}
    ]
    assert_same_rows(length_profile(histogram, [10, 5000, 10**7]), expected)


def test_jobs_match_sentencepiece_on_sample_data(
    spark, sample_dir, model_file, library
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: library.encode(doc["text"] or "") for doc in docs}
    encoded_df = queries.sentence_piece_ids(spark, sample_dir)
    assert_same_rows(
        encoded_df,
        [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()],
    )
    lengths = list(map(len, ids_by_doc.values()))
    profile = rows(queries.token_length_profile(spark, sample_dir, str(model_file)))
    assert {row[0] for row in profile} >= set(lengths)
    for limit, n_docs, _, n_kept_tokens, *_ in profile:
        assert (n_docs, n_kept_tokens) == (
            lengths.count(limit),
            sum(min(n, limit) for n in lengths),
        )


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_piece_model()
