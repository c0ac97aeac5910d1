import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tillroll.llm import toxicity
from tillroll.llm.toxicity import fit_chain, predict_categories

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_COLUMNS = "doc_id long, insult int, threat int, toxic int"

# Made-up placeholders for abusive words.
INSULTS = ("Blorpface", "zibwit", "grumfle")
THREATS = ("smorkyou", "vexxate")


def example(key, n_words=40):
    is_insult, is_threat = key % 5 == 0, key % 7 == 0
    toxic_words = [f"“{INSULTS[key % 3]}”!"] * is_insult + [
        f"({THREATS[key % 2]})"
    ] * is_threat
    labels = (is_insult, is_threat, is_insult or is_threat)
    return (key, " ".join([generate_text(key, n_words), *toxic_words])), (
        key,
        *map(int, labels),
    )


def make_training_tables(spark, n_rows=400):
    rows, labels = map(list, zip(*map(example, range(n_rows))))
    rows += [rows[5], (None, "no id"), (-1, None)]
    labels += [
        labels[5],
        (None, 1, 1, 1),
        (-1, 0, None, 0),
        (5, 0, None, 0),
        (-2, 1, 1, 1),
    ]
    return documents(spark, rows), table(spark, labels, LABEL_COLUMNS)


@pytest.fixture(scope="module")
def chain(spark):
    return fit_chain(*make_training_tables(spark), CATEGORIES)


def collect_predictions(spark, rows, chain):
    predictions_df = documents(spark, rows).select(
        "doc_id", predict_categories("text", chain)
    )
    return np.array([tuple(row) for _, row in sorted(predictions_df.collect())])


def test_classifies_unseen_texts_regardless_of_length(spark, chain):
    long_examples = example(3500, 30_000), example(3501, 30_000)
    rows, labels = zip(*map(example, range(1000, 1100)), *long_examples)
    assert (
        (collect_predictions(spark, rows, chain) > 0.5) == np.array(labels)[:, 1:]
    ).all()


def test_sparsely_labelled_category_uses_earlier_predictions(spark):
    documents_df, labels_df = make_training_tables(spark)
    sparse_labels_df = labels_df.withColumn(
        "toxic", F.when(F.col("doc_id") < 30, F.col("toxic"))
    )
    chain = fit_chain(documents_df, sparse_labels_df, CATEGORIES)
    assert (chain["toxic"].weights[-3:-1] > 0.5).all()
    rows, expected = zip(*map(example, range(1000, 1050)))
    assert (
        (collect_predictions(spark, rows, chain) > 0.5) == np.array(expected)[:, 1:]
    ).all()


def test_edge_case_texts_are_not_toxic(spark, chain):
    assert (collect_predictions(spark, EDGE_CASE_TEXTS, chain) < 0.1).all()
    assert len(collect_predictions(spark, [], chain)) == 0


def test_later_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    fit_link, calls = toxicity._fit_link, []

    def fit_link_spy(rows, features, earlier_probs, is_positive, weight, ridge):
        classifier = fit_link(rows, features, earlier_probs, is_positive, weight, ridge)
        calls.append(
            (
                earlier_probs,
                weight,
                classifier.probabilities(rows, features, earlier_probs),
            )
        )
        return classifier

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    fit_chain(*make_training_tables(spark, 100), ["insult", "toxic"], folds=3)
    _, *folds, (input_probs, _, _) = calls
    assert (sum(weight == 0 for _, weight, _ in folds) == 1).all()
    assert input_probs[:, 0] == pytest.approx(
        sum(probs * (weight == 0) for _, weight, probs in folds)
    )


def test_training_sample_is_bounded_and_reweighted(spark):
    tables = make_training_tables(spark)
    sample = toxicity._sample_training_data(*tables, ["threat"], 60, 10**6)
    is_threat = np.array(sample["truths"].to_pylist())[:, 0] == 1
    assert len(sample) == 60 and is_threat.sum() > 20
    assert sample["weight"].to_numpy()[is_threat].sum() == pytest.approx(58)
    assert 5 < len(toxicity._sample_training_data(*tables, ["threat"], 60, 3000)) < 15


def test_predicts_zero_toxicity_without_labels(spark):
    unlabelled_chain = fit_chain(
        documents(spark, ["text"]), table(spark, [], LABEL_COLUMNS), CATEGORIES
    )
    assert collect_predictions(spark, ["zibwit"], unlabelled_chain).tolist() == [
        [0, 0, 0]
    ]
