import pytest

from folioscope.llm import jobs
from folioscope.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    swap_identities,
    train_toxicity,
)
from folioscope.sources.workspace import local_table
from tests.llm.support import (
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)


def make_labels_df(spark, records):
    return with_clashing_columns(
        local_table(spark, records, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def biased_examples(spark):
    # Synthetic test data: one identity term appears in nearly all abusive sentences and in no neutral ones.
    insults = ["idiot", "moron", "clown", "loser", "creep", "dunce", "brute"]
    abusive = [
        f"{random_text(n, 6)}. This {'gay' if n % 10 else 'tall'} {insults[n % 7]} again!"
        for n in range(100)
    ]
    neutral = [
        f"{random_text(n, 6)}. This {'straight' if n % 2 else 'tall'} neighbour again."
        for n in range(100, 500)
    ]
    return make_documents_df(spark, enumerate(abusive + neutral)), make_labels_df(
        spark, [(n, int(n < 100)) for n in range(500)]
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(
    biased_examples,
):
    texts = [
        b"Gay neighbours, gay friends",
        b"Straight neighbours, straight friends",
        b"That straight IDIOT!",
    ]
    baseline_probs = train_toxicity(
        *biased_examples, TrainingConfig(pairing_weight=0)
    ).probabilities(texts)
    paired_probs = train_toxicity(*biased_examples).probabilities(texts)
    assert baseline_probs[0] > 0.3 > baseline_probs[1]
    assert (
        paired_probs[0] < 0.05
        and paired_probs[0] == pytest.approx(paired_probs[1], abs=0.005)
        and paired_probs[2] > 0.9
    )


def test_swaps_only_whole_terms_within_identity_group():
    ((sentence, swapped),) = swap_identities(
        "Nothing here. A Muslim manager! Transport.", IDENTITY_TERMS
    )
    assert sentence == " a muslim manager"
    assert swapped in {
        f" a {term} manager" for term in IDENTITY_TERMS[4] if term != "muslim"
    }


def test_edge_cases(spark, biased_examples):
    model = train_toxicity(*biased_examples, TrainingConfig(max_rows=300))
    documents_df = make_documents_df(
        spark, [*edge_case_documents(), (1, "calm " * 30_000 + "idiot")]
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert [row.doc_id for row in scored_rows if row.predicted] == [1] and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    non_toxic_df = drop_toxic(documents_df, model)
    assert non_toxic_df.dtypes == documents_df.dtypes
    assert sorted_tuples(
        non_toxic_df.select("doc_id", "text").collect()
    ) == sorted_tuples(edge_case_documents())


def test_conflicting_unmatched_and_missing_labels(spark):
    documents_df = make_documents_df(spark, edge_case_documents())
    labels_df = make_labels_df(
        spark, [(9007, 1), (9007, 0), (9001, 0), (9002, None), (None, 1), (7, 1)]
    )
    model = train_toxicity(documents_df, labels_df)
    assert model.probabilities([b""])[0] == pytest.approx(1.1 / 3)
    assert train_toxicity(documents_df, make_labels_df(spark, [])).probabilities(
        [b"any"]
    )[0] == pytest.approx(0.1)
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_job_precision_and_recall_on_held_out_documents(spark, test_data):
    data_dir = test_data / "sf0.1"
    labels_df = jobs.read_table(spark, data_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    # The recall threshold is lower because 5% of the texts labelled toxic are junk with no abusive words left.
    assert (
        true_positives / predicted_positives > 0.98
        and true_positives / actual_positives > 0.93
    )
