import math
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece

from folioscope.llm import jobs
from folioscope.llm.piece_lattice import DEFAULT_MODEL_FILE, load_piece_model
from folioscope.llm.piece_sampling import decode_pieces, sample_segmentations
from folioscope.sources.workspace import local_table
from tests.llm.support import (
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def all_segmentations(processor, model, text, alpha):
    def enumerate_paths(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := processor.piece_to_id(suffix[:length])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in enumerate_paths(suffix[length:])
                )

    paths = enumerate_paths(f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(alpha * model.log_probabilities[list(path)].sum())
        for path in paths
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def test_exhaustive_sampling_returns_each_segmentation_once(spark, processor, model):
    expected = all_segmentations(processor, model, "thé  at", 0.3)
    samples = sample_segmentations(
        make_documents_df(spark, [(1, "thé  at")]), model, len(expected) + 3, 0.3
    ).collect()
    assert len(samples) == len(expected) > 20
    assert {
        tuple(row.piece_ids): math.exp(row.log_probability) for row in samples
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in samples} == {0}
    assert [row.perturbed_score for row in samples] == sorted(
        (row.perturbed_score for row in samples), reverse=True
    )


def test_samples_without_replacement_with_unbiased_weights(spark, processor, model):
    probabilities = all_segmentations(processor, model, "at on", 0.15)
    num_rows = 8000
    samples = sample_segmentations(
        make_documents_df(spark, [(n, "at on") for n in range(num_rows)]),
        model,
        3,
        0.15,
    ).collect()
    draw_counts = Counter((row.sample_no, tuple(row.piece_ids)) for row in samples)
    estimates = defaultdict(float)
    for row in samples:
        estimates[tuple(row.piece_ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / num_rows
        )
    for path, prob in probabilities.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_path, first_prob in probabilities.items()
            if first_path != path
        )
        assert (
            draw_counts[1, path] / num_rows,
            draw_counts[2, path] / num_rows,
        ) == pytest.approx((prob, second_draw_prob), abs=0.02)
        assert estimates[path] == pytest.approx(prob, abs=0.015)


def test_edge_cases_round_trip_through_decode_pieces_and_sentencepiece(
    spark, processor, model
):
    records = [*edge_case_documents(), (1, "  <s> a\n\nb  "), (2, "a" * 5000)]
    sampled_df = sample_segmentations(make_documents_df(spark, records), model, 3)
    actual = sampled_df.withColumn("text", decode_pieces("piece_ids", model)).collect()
    expected = [(doc_id, text or "") for doc_id, text in records]
    assert sorted_tuples(
        (row.doc_id, row.text) for row in actual if row.sample_no == 1
    ) == sorted_tuples(expected)
    assert {
        (row.doc_id, processor.decode(row.piece_ids) or "") for row in actual
    } == set(expected)
    (null_text_row,) = (row for row in actual if row.doc_id == 9001)
    assert (
        null_text_row.piece_ids,
        null_text_row.log_probability,
        null_text_row.log_inclusion,
    ) == ([], 0, 0)


def test_samples_depend_only_on_row_and_seed(spark, model):
    records = [(n, random_text(n % 3, 40).replace("w", "thenation")) for n in range(20)]

    def sample_first_documents(input_records, seed):
        sampled_df = sample_segmentations(
            make_documents_df(spark, input_records), model, seed=seed
        )
        return sorted_tuples(sampled_df.filter("doc_id < 4").collect())

    assert (
        sample_first_documents(records, 0)
        == sample_first_documents(records[3::-1], 0)
        != sample_first_documents(records, 1)
    )


def test_decode_pieces_edge_cases(spark, model):
    piece_ids_df = local_table(
        spark,
        [(1, None), (2, []), (3, [1, 264, 2]), (4, [258])],
        "n int, ids array<int>",
    )
    decoded = piece_ids_df.select("n", decode_pieces("ids", model)).collect()
    assert sorted_tuples(decoded) == [(1, None), (2, ""), (3, "a"), (4, "�")]


def test_empty_table(spark, model):
    assert sample_segmentations(make_documents_df(spark, []), model).count() == 0


def test_job_returns_distinct_lossless_segmentations_for_all_documents(spark, tables):
    result_df = jobs.sampled_segmentations(spark, tables)
    agg_exprs = (
        "every(round_trip)",
        "count(distinct doc_id)",
        "count(distinct doc_id, piece_ids) = count(*)",
    )
    assert result_df.selectExpr(*agg_exprs).first() == (
        True,
        jobs.read_table(spark, tables, "documents").count(),
        True,
    )
