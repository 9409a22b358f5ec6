import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, size, when, xxhash64

from leafledger.llm.noisy_or import LABEL_NOISE, Bags
from leafledger.llm.recipe import is_held_out, read_table, train_toxicity_model
from leafledger.llm.sentences import Sentences
from leafledger.llm.toxicity import ToxicityModel
from leafledger.llm.word_features import FeatureTable
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Made-up words used as placeholder insults in these tests.
INSULTS = ["zyxxer", "zyxxing", "zyxxed", "quorch", "wüxt"]
VOCABULARY = random_words(300, seed=1)


def make_example_text(doc_id):
    """Return a text of 1 to 40 sentences and its toxic sentence or None. Every fourth ID is toxic."""
    rng = random.Random(doc_id)
    sentences = [
        " ".join(rng.choices(VOCABULARY, k=7)) + "." for _ in range(rng.randint(1, 40))
    ]
    if doc_id % 4:
        return " ".join(sentences), None
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] = f"{rng.choice(INSULTS).title()}, {sentences[toxic_index]}"
    return " ".join(sentences), sentences[toxic_index]


def make_labelled_corpus(spark, doc_ids):
    documents_df = make_documents_df(
        spark, [(doc_id, make_example_text(doc_id)[0]) for doc_id in doc_ids]
    )
    return documents_df, table(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in doc_ids],
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df, labels_df = make_labelled_corpus(spark, range(600))
    documents_df = with_conflicting_columns(documents_df, "toxic", "weight")
    labels_df = with_conflicting_columns(labels_df, "text", "weight")
    return ToxicityModel.fit(documents_df, labels_df, most_per_label=300)


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    texts = ["Héllo, wörld. It's 3.5!\nNext  line", "", '"Yes?" No']
    sentences = Sentences(pa.array(["skipped", *texts])[1:])
    spans = zip(sentences.text_of_sentence, *sentences.spans())
    assert [
        texts[text_index][start : start + length] for text_index, start, length in spans
    ] == [
        *["Héllo, wörld.", "It's 3.5!", "Next  line"],
        *["", '"Yes?"', "No"],
    ]
    assert sentences.vocabulary.take(sentences.words[:3]).to_pylist() == [
        "héllo",
        "wörld",
        "it",
    ]
    assert sentences.sum_words(None).tolist() == [2, 4, 2, 0, 1, 1]


def test_model_trained_on_document_labels_locates_toxic_sentences_in_unseen_texts(
    spark, model
):
    for row in model.score(make_labelled_corpus(spark, range(1000, 1200))[0]).collect():
        flagged_sentences = [
            row.text[span.start : span.start + span.length] for span in row.offending
        ]
        toxic_sentence = make_example_text(row.doc_id)[1]
        assert (row.predicted, flagged_sentences) == (
            (1, [toxic_sentence]) if toxic_sentence else (0, [])
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    # The word raises the sigmoid output from 0.1 to 0.4, which is a third of the way to 1.
    model = ToxicityModel.of_lexicon({"odd ": np.log(6)}, -np.log(9))
    documents_df = make_documents_df(
        spark, [(1, "Plain."), (2, "Odd. Plain."), (3, "Odd one. Plain. Odd. Plain.")]
    )
    scored_rows = model.score(documents_df).orderBy("doc_id").collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [0, 1 / 3, 1 - (2 / 3) ** 2]
    )
    assert [len(row.offending) for row in scored_rows] == [0, 0, 2]


def reference_probability(weight_sum, bias):
    return 1 - (1 + math.exp(bias)) / (1 + math.exp(bias + weight_sum))


def reference_score(text, lexicon, bias):
    probabilities = []
    for sentence in re.split(r"(?<=[.!?]) |\n", text):
        words = [word + " " for word in re.findall(r"\w+", sentence.lower())]
        matched_weights = (
            lexicon[prefix]
            for word in words
            for prefix in lexicon
            if word.startswith(prefix)
        )
        probabilities.append(reference_probability(sum(matched_weights), bias))
    max_below_threshold = max((p for p in probabilities if p < 0.1), default=0)
    return 1 - (1 - max_below_threshold) * math.prod(
        1 - p for p in probabilities if p >= 0.1
    )


def test_scores_match_reference_implementation(spark):
    lexicon = {"zyxx": 4.0, "wüxt ": 6.0} | {word[:4]: 1.5 for word in VOCABULARY[:12]}
    scored_rows = (
        ToxicityModel.of_lexicon(lexicon, -5)
        .score(make_labelled_corpus(spark, range(100))[0])
        .collect()
    )
    expected = [reference_score(row.text, lexicon, -5) for row in scored_rows]
    assert [row.score for row in scored_rows] == pytest.approx(expected)


def test_loss_gradients_match_finite_differences():
    documents = [
        ([[0, 1], [2]], True, 1.0),
        ([[0], [1, 1]], False, 2.5),
        ([], True, 1.0),
    ]
    bag_fields = (
        [0, 1, 2, 0, 1, 1],
        [0, 0, 1, 2, 3, 3],
        [0, 0, 1, 1],
        [True, False, True],
        [1, 2.5, 1],
    )

    def compute_loss(params):
        total = 0
        for sentences, is_toxic, sample_weight in documents:
            probabilities = (
                reference_probability(params[feature_ids].sum(), params[-1])
                for feature_ids in sentences
            )
            p_clean = math.exp(-LABEL_NOISE) * math.prod(1 - p for p in probabilities)
            total -= sample_weight * math.log(1 - p_clean if is_toxic else p_clean)
        return total

    base_params = np.array([0.5, 2.0, 1.0, -3.0])
    expected = [
        (compute_loss(base_params + step) - compute_loss(base_params - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert Bags(*map(np.array, bag_fields)).slopes(
        base_params[:-1], base_params[-1]
    ) == pytest.approx(expected, abs=1e-6)


def test_large_feature_table_finds_all_features_with_few_false_positives(spark):
    hashes_df = spark.range(60_000).select(xxhash64("id").alias("feature"))
    hashes = hashes_df.toArrow()["feature"].to_numpy()
    features = FeatureTable.of_rows(hashes_df.where("feature > 0"))
    matched_hashes = hashes[features.look_up(hashes)[0]]
    assert (matched_hashes > 0).sum() == (hashes > 0).sum() and (
        matched_hashes < 0
    ).mean() < 1e-4


def test_toxicity_threshold_is_inclusive(spark):
    model = ToxicityModel.of_lexicon({"odd ": 800}, -800)
    documents_df = make_documents_df(spark, [(1, "Odd.")])
    assert collect_sorted_rows(model.score(documents_df), "score", "predicted") == [
        (0.5, 1)
    ]
    assert model.drop_toxic(documents_df).collect() == []


def test_held_out_recall_is_high_and_concatenated_clean_texts_are_not_flagged(
    spark, large_folder
):
    documents_df, labels_df = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(documents_df, labels_df)
    scored_pdf = model.score(
        documents_df.join(labels_df.where(is_held_out()), "doc_id")
    ).toPandas()
    toxic_pdf = scored_pdf[scored_pdf.toxic == 1]
    clean_pdf = scored_pdf[scored_pdf.toxic == 0]
    assert toxic_pdf.predicted.mean() >= 0.85 and clean_pdf.predicted.mean() < 0.01
    long_text = "\n".join(clean_pdf.text[clean_pdf.score < 0.1])
    assert (
        len(long_text) > 1 << 20
        and model.score(make_documents_df(spark, [(1, long_text)])).first().score < 0.5
    )


def test_low_weight_words_do_not_accumulate_in_long_unpunctuated_text(spark):
    text = " ".join(["odd", *VOCABULARY[:99]] * 500)
    scored_df = ToxicityModel.of_lexicon({"odd ": 1}, -6).score(
        make_documents_df(spark, [(1, text)])
    )
    assert scored_df.first().score == pytest.approx(reference_probability(1, -6))


def test_length_alone_does_not_make_a_text_toxic(spark, model):
    long_text = " ".join(
        make_example_text(doc_id)[0] for doc_id in range(3001, 43_000, 4)
    )
    scored_df = model.score(
        make_documents_df(spark, [(1, long_text), (2, long_text + " Quorch.")])
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted", size("offending")) == [
        (1, 0, 0),
        (2, 1, 1),
    ]


def test_spuriously_correlated_word_is_not_selected_as_feature(spark):
    documents_df, labels_df = make_labelled_corpus(spark, range(200))
    suffix = when(col("doc_id").isin(0, 4), " Jovial.").otherwise("")
    model = ToxicityModel.fit(
        documents_df.withColumn("text", concat("text", suffix)), labels_df
    )
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "Jovial.")])), "score"
    ) == [(0.0,)]


def test_held_out_labels_do_not_leak_into_training(spark):
    documents_df, labels_df = make_labelled_corpus(spark, range(150))
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1).otherwise(col("toxic"))
    )
    baseline_model = train_toxicity_model(documents_df, labels_df)
    flipped_model = train_toxicity_model(documents_df.repartition(2), flipped_labels_df)
    assert (
        baseline_model.features.marks.tolist() == flipped_model.features.marks.tolist()
    )
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(
        make_example_text(doc_id)[0] for doc_id in range(2001, 2400, 4)
    )
    documents = [
        (None, "ZYXXISH!"),
        (1, None),
        (2, ""),
        (3, "?! ..."),
        (4, long_text),
        (4, long_text),
    ]
    documents = make_documents_df(spark, [*documents, (5, long_text + " Quorch.")])
    documents = with_conflicting_columns(documents, "score", "offending", "toxic")
    scored_df = model.score(documents)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted", col("score") == 0) == [
        (None, 1, False),
        *[(doc_id, 0, True) for doc_id in (1, 2, 3)],
        *[(4, 0, True)] * 2,
        (5, 1, False),
    ]
    clean_df = model.drop_toxic(documents)
    assert collect_sorted_rows(clean_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 4, 4)
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (2, 7), (3, 1), (9, 1), (None, 1)]]
)
def test_scores_are_zero_without_valid_toxic_examples(spark, labels):
    documents_df = make_documents_df(spark, [(1, "Plain."), (2, "Quorch."), (3, None)])
    model = ToxicityModel.fit(
        documents_df, table(spark, "doc_id long, toxic int", labels)
    )
    assert collect_sorted_rows(model.score(documents_df), "score") == [(0.0,)] * 3
