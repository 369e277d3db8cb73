from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from quayload.feeds.inputs import read_input
from quayload.llm import queries
from quayload.llm.pseudo_likelihood import (
    ModelSize,
    score_documents,
    train_masked_model,
)
from quayload.llm.quality import filter_by_quality
from quayload.llm.scratch import stored
from quayload.llm.window_network import WindowNetwork
from tests.llm import samples
from tests.llm.samples import make_documents
from tests.support import assert_matches_sql, get_data_dir, collect_sorted_rows

GRAMMAR = [
    ["The", "A", "Every"],
    ["small", "old", "green", "lazy"],
    ["boat", "crane", "gull", "pilot"],
    ["sees", "lifts", "follows"],
    ["cargo.", "ropes.", "fish!"],
]


def generate_sentence_words(seed: int, n_sentences: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(choices) for _ in range(n_sentences) for choices in GRAMMAR]


@pytest.fixture(scope="module")
def model(spark):
    corpus = make_documents(
        spark,
        [(n, " ".join(generate_sentence_words(n, 100))) for n in range(400)],
        "code",
    )
    return train_masked_model(corpus, ModelSize(class_words=8))


def get_word_probability(model, words: list[str], position: int) -> float:
    """Return the probability of the word at ``position`` given its context."""
    return math.exp(model.log_probabilities([" ".join(words).encode()])[0][position])


def test_unseen_sentences_have_lower_perplexity_than_shuffled_words(spark, model):
    grammatical = [generate_sentence_words(seed, 10) for seed in range(1000, 1030)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in grammatical]
    docs = make_documents(spark, enumerate(map(" ".join, grammatical + shuffled)))
    perplexities = [
        row[3] for row in sorted(collect_sorted_rows(score_documents(docs, model)))
    ]
    optimal_perplexity = math.prod(map(len, GRAMMAR)) ** (1 / len(GRAMMAR))
    assert max(perplexities[:30]) < 1.25 * optimal_perplexity
    assert min(perplexities[30:]) > 5 * optimal_perplexity


def test_masked_word_probabilities_are_normalized(model):
    sentence = "The old crane lifts cargo.".split()
    vocabulary = [word for choices in GRAMMAR for word in choices]
    probabilities = [
        get_word_probability(model, [*sentence[:2], word, *sentence[3:]], 2)
        for word in vocabulary
    ]
    assert 0.95 < sum(probabilities) <= 1


def test_prediction_uses_both_left_and_right_context(spark):
    trigrams = [[left, left + right, right] for left in "ab" for right in "xy"]
    corpus = make_documents(
        spark, enumerate(map(" ".join, trigrams * 10_000))
    ).coalesce(1)
    model = train_masked_model(corpus)
    assert min(get_word_probability(model, trigram, 1) for trigram in trigrams) > 0.9


def test_sums_word_log_probabilities_for_each_edge_case_row(spark, model):
    short_doc = "A lazy zebra sees".split()
    long_doc = generate_sentence_words(7, 30_000)
    rows = [
        (1, None),
        (2, " "),
        (None, " ".join(short_doc)),
        *[(3, " ".join(short_doc))] * 2,
    ]
    docs = make_documents(
        spark, [*rows, (4, " ".join(long_doc))], "n_words", "log_likelihood"
    ).coalesce(1)
    scores = collect_sorted_rows(score_documents(docs, model))
    log_likelihood = sum(
        math.log(get_word_probability(model, short_doc, position))
        for position in range(4)
    )
    expected = pytest.approx(
        (4, log_likelihood, math.exp(-log_likelihood / 4)), rel=1e-4
    )
    assert scores[:2] == [(1, 0, 0, None), (2, 0, 0, None)]
    assert [row[1:] for row in scores if row[0] in (3, None)] == [expected] * 3
    assert scores[4][1] == len(long_doc) and scores[4][3] < 5


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rng = random.Random(0)
    vocabulary = samples.words("lexicon", 600)
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(30)]
    edge_case_rows = [
        (None, texts[0]),
        (1, texts[1]),
        (2, texts[3]),
        (40, None),
        (41, ""),
    ]
    docs = make_documents(
        spark, [*enumerate(texts), *edge_case_rows], "serial", "share"
    ).coalesce(1)
    model_size = ModelSize(embedded_words=16, class_words=4)
    broadcast_model, split_model = (
        train_masked_model(docs, replace(model_size, broadcast_words=n))
        for n in (600, 16)
    )

    word_counts = Counter(
        word
        for _, text, *_ in collect_sorted_rows(docs)
        for word in (text or "").split()
    )
    assert broadcast_model.rare_words.isEmpty()
    assert (
        split_model.rare_words.count()
        == sum(count > 1 for count in word_counts.values()) - 16
    )
    expected = collect_sorted_rows(score_documents(docs, broadcast_model))
    assert collect_sorted_rows(score_documents(docs, split_model)) == [
        pytest.approx(row) for row in expected
    ]


def test_rejects_broadcast_vocabulary_smaller_than_embedding_vocabulary():
    with pytest.raises(ValueError, match="broadcast"):
        ModelSize(broadcast_words=10)


def test_model_trained_on_empty_corpus_can_score(spark):
    untrained_model = train_masked_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), untrained_model).isEmpty()
    assert 0 < get_word_probability(untrained_model, ["any", "words"], 0) < 1


def test_gradients_match_finite_differences():
    network = WindowNetwork.untrained(
        inputs=4, classes=3, neighbours=2, embedding=2, hidden=3
    )
    network = replace(network, state=network.state.astype(np.float64) * 5)
    contexts = np.array([[0, 1], [1, 1], [3, 0]])
    classes = np.array([2, 0, 1])
    numerical_gradient = []
    for step in np.eye(network.state.shape[1]) * 1e-6:
        perturbed_networks = (
            replace(network, state=network.state + delta) for delta in (-step, step)
        )
        lower, upper = (
            net.log_probabilities(contexts, classes).sum() for net in perturbed_networks
        )
        numerical_gradient.append((lower - upper) / 2e-6)
    assert network.gradient(contexts, classes) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_held_out_low_quality_documents_have_higher_perplexity(spark):
    data_dir = get_data_dir("sf0.01")
    docs, labels_df = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_masked_model(
        stored(filter_by_quality(docs.join(labels_df, "doc_id", "left_anti")))
    )
    scores_df = score_documents(docs, model).join(labels_df, "doc_id")
    quality, perplexity = np.array(
        collect_sorted_rows(scores_df.select("quality", "pseudo_perplexity"))
    ).T
    assert (perplexity[quality == 0, None] > perplexity[quality == 1]).mean() > 0.8


def test_language_model_query_scores_every_word_of_every_document(spark):
    data_dir = get_data_dir("sf0.001")
    scores_df = queries.language_model_scores(spark, data_dir).filter(
        "log_likelihood < 0"
    )
    word_count_sql = (
        r"SELECT doc_id, len(regexp_extract_all(text, '\S+')) AS n_words FROM documents"
    )
    assert_matches_sql(scores_df.select("doc_id", "n_words"), word_count_sql, data_dir)
