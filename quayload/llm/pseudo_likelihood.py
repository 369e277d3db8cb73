"""Score documents by masked pseudo-likelihood under a model that is trained on the corpus.

Each word in turn is masked and predicted from its left and right context, and a document's score
is the sum of these log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020).

A class-factored softmax keeps this affordable for every word of a corpus. The network predicts a
class, and corpus counts give each word's probability within it. The most frequent words each have
their own class. All others are classed by word shape: initial capitalization and last character.
Out-of-vocabulary (OOV) words, seen at most once, split their class's remaining probability mass
using a byte-level fallback model, so the model is a distribution over all possible words.

Every other word has its own count, with no cap on vocabulary size. The most frequent are broadcast.
The rest stay in a table that grows with the corpus, and are joined to the documents that use them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from quayload.llm.hashing import HashTable
from quayload.llm.rows import doc_id, literal, text_bytes
from quayload.llm.scratch import Scratch, stored
from quayload.llm.tasks import Rows, chunk_rows, map_rows, tree_aggregate
from quayload.llm.window_network import WindowNetwork
from quayload.llm.words import WHITE_SPACE, Spans, split_words

# Groups of final bytes that determine a word's shape. All other bytes form one more group.
_SUFFIX_CLASSES = [
    *string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    "!?",
    ",;:",
]
_NUM_WORD_SHAPES = 2 * (len(_SUFFIX_CLASSES) + 1)
_SUFFIX_CLASS_BY_BYTE = np.array(
    [
        sum(n for n, group in enumerate(_SUFFIX_CLASSES, 1) if chr(byte) in group)
        for byte in range(256)
    ],
    np.uint64,
)
# Network input ids: the word shapes, the padding token at text boundaries, then the frequent words.
_EDGE = _NUM_WORD_SHAPES
_FIRST_WORD = _NUM_WORD_SHAPES + 1
_CHUNKS_PER_COUNT_BATCH = 32
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_words long, draft double, "
    "code array<long>, uses array<long>, spelt array<double>"
)


@dataclass(frozen=True)
class ModelSize:
    """Size limits for the part of the model that each task holds, independent of the corpus.

    The top ``embedded_words`` by frequency have their own embedding, and the top ``class_words``
    their own class. ``reach`` is the number of context words on each side. The counts of the top
    ``broadcast_words`` are broadcast to every task; this setting does not affect scores.
    """

    broadcast_words: int = 1 << 17
    embedded_words: int = 2048
    class_words: int = 32
    reach: int = 2
    embedding: int = 12
    hidden: int = 32

    def __post_init__(self):
        if self.broadcast_words < max(self.embedded_words, self.class_words):
            raise ValueError(
                "words with their own embedding or class must be broadcast"
            )


class Examples(NamedTuple):
    """Per-word features: hash code, context, target class and index into `Vocabulary.shares`."""

    words: Spans
    codes: np.ndarray
    contexts: np.ndarray
    classes: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast words by frequency rank, with log-probabilities.

    ``shares`` holds within-class log-probabilities: the total OOV mass of each shape, then one value
    per rank. ``spelling`` holds byte log-probabilities, where whitespace marks the end of a word.
    """

    size: ModelSize
    ranks: HashTable
    shares: np.ndarray
    spelling: np.ndarray

    def examples(self, texts: Sequence[bytes]) -> Examples:
        size, words = self.size, split_words(texts)
        codes = _word_codes(words)
        ranks = self.ranks.get(codes)
        shapes = (codes % _NUM_WORD_SHAPES).astype(np.int32)

        def encode_words(limit: int, offset: int) -> np.ndarray:
            return np.where((ranks >= 0) & (ranks < limit), ranks + offset, shapes)

        padding = size.reach * np.repeat(
            np.arange(1, len(texts) + 1), np.diff(words.bounds)
        )
        positions = np.arange(len(codes)) + padding
        inputs = np.full(len(codes) + size.reach * (len(texts) + 1), _EDGE)
        inputs[positions] = encode_words(size.embedded_words, _FIRST_WORD)
        offsets = [offset for offset in range(-size.reach, size.reach + 1) if offset]
        contexts = np.stack([inputs[positions + offset] for offset in offsets], axis=1)
        entries = encode_words(size.broadcast_words, _NUM_WORD_SHAPES)
        return Examples(
            words,
            codes,
            contexts,
            encode_words(size.class_words, _NUM_WORD_SHAPES),
            entries,
        )

    def within_class(self, examples: Examples) -> np.ndarray:
        """Return each word's log-probability given its class, with byte fallback if unranked."""
        words = examples.words
        cum_log_probs = np.cumsum(
            self.spelling.take(np.frombuffer(words.data, np.uint8))
        )
        fallback_log_probs = cum_log_probs[words.ends] - cum_log_probs[words.starts - 1]
        return self.shares[examples.entries] + fallback_log_probs * (
            examples.entries < _NUM_WORD_SHAPES
        )


class MaskedModel(NamedTuple):
    """A trained model. The vocabulary and network are broadcast, about 4 MB at the default size.

    ``rare_words`` is a materialized table of the counted words outside the broadcast vocabulary,
    with columns ``code`` and ``share``, the word's log-probability within its class.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame

    def log_probabilities(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Score a few texts word by word, without Spark. The ``rare_words`` use byte fallback."""
        examples = self.vocabulary.examples(texts)
        class_log_probs = self.network.log_probabilities(
            examples.contexts, examples.classes
        )
        return examples.words.by_text(
            class_log_probs + self.vocabulary.within_class(examples)
        )


def train_masked_model(
    docs: DataFrame, size: ModelSize = ModelSize(), rounds: int = 2, epochs: int = 1
) -> MaskedModel:
    """Count all words, then train the network on every word of every document.

    Each epoch splits the documents by hash across ``rounds``. In a round, each task trains a replica
    of the network on its documents, and the replicas are averaged, weighted by word count. The
    weights thus depend slightly on how the input is partitioned. Duplicate rows count as often as
    they occur, and a corpus without words leaves the network untrained.

    The model also learns any noise common in its corpus. To rank by quality, train on clean text.
    """
    sc = docs.sparkSession.sparkContext
    texts = _select_texts(docs)
    vocabulary, rare_words = _build_vocabulary(texts.select("text"), size)
    network = WindowNetwork.untrained(
        inputs=_FIRST_WORD + size.embedded_words,
        classes=_NUM_WORD_SHAPES + size.class_words,
        neighbours=2 * size.reach,
        embedding=size.embedding,
        hidden=size.hidden,
    )
    vocabulary_bc = sc.broadcast(vocabulary)
    for round_index in [*range(rounds)] * epochs:
        batch = texts.filter(
            pmod(xxhash64("doc_id", "text"), lit(rounds)) == round_index
        )
        n_words, state = tree_aggregate(
            batch.select("text"), _train_copy, _add_copies, vocabulary_bc, network
        )
        if n_words:
            network = replace(network, state=(state / n_words).astype(np.float32))
    vocabulary_bc.destroy()
    return MaskedModel(vocabulary, network, rare_words)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity`` per input row.

    ``log_likelihood`` sums natural logarithms over all words of the text, without truncation. A null
    or wordless text scores 0 with a null perplexity, and a perplexity that overflows a double is
    infinite. Rows are scored independently, regardless of their ids. Other columns are ignored, and
    empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    with Scratch() as scratch:
        partial_scores = map_rows(
            _select_texts(docs), _draft_scores, _PARTIAL_SCORES_SCHEMA, model_bc
        )
        partial_scores = scratch.store(
            partial_scores.withColumn("serial", monotonically_increasing_id())
        )
        model_bc.destroy()
        fallback_words = partial_scores.select(
            "serial", inline(arrays_zip("code", "uses", "spelt"))
        )
        correction = F.sum(col("uses") * (col("share") - col("spelt"))).alias("gain")
        corrections = (
            fallback_words.join(model.rare_words, "code")
            .groupBy("serial")
            .agg(correction)
        )
        total = (col("draft") + coalesce("gain", lit(0.0))).alias("log_likelihood")
        scores = stored(
            partial_scores.join(corrections, "serial", "left").select(
                "doc_id", "n_words", total
            )
        )
    return scores.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text_bytes().alias("text"))


def _build_vocabulary(
    texts: DataFrame, size: ModelSize
) -> tuple[Vocabulary, DataFrame]:
    """Build the vocabulary and rare-word table, omitting singletons as they would predict themselves."""
    partial_counts = map_rows(
        texts, _tally, "is_word boolean, code array<long>, uses array<long>"
    )
    counts = partial_counts.select("is_word", inline(arrays_zip("code", "uses")))
    with Scratch() as scratch:
        counts = scratch.store(
            counts.groupBy("is_word", "code").agg(F.sum("uses").alias("uses"))
        )
        shape_counts, singleton_counts, byte_counts = _compute_smoothed_counts(counts)
        repeated = counts.filter("is_word AND uses > 1")
        frequent = repeated.orderBy(desc("uses"), "code").limit(size.broadcast_words)
        ranked = frequent.toArrow()
        codes = ranked["code"].to_numpy().view(np.uint64)
        word_counts = ranked["uses"].to_numpy()
        shapes = (codes % _NUM_WORD_SHAPES).astype(np.int64)
        class_words = slice(size.class_words)
        class_counts = shape_counts - np.bincount(
            shapes[class_words], word_counts[class_words], _NUM_WORD_SHAPES
        )

        class_count = literal(class_counts.tolist(), "array<double>")[
            _shape_from_code()
        ]
        rare = repeated.join(frequent, "code", "left_anti")
        rare = stored(rare.select("code", ln(col("uses") / class_count).alias("share")))

    word_probs = word_counts / class_counts[shapes]
    word_probs[class_words] = 1
    within_class_probs = np.concatenate([singleton_counts / class_counts, word_probs])
    byte_probs = byte_counts / byte_counts.sum()
    byte_probs[list(WHITE_SPACE)] = byte_probs[list(WHITE_SPACE)].sum()
    ranks = HashTable.of(codes, np.arange(len(codes)))
    return Vocabulary(size, ranks, np.log(within_class_probs), np.log(byte_probs)), rare


def _compute_smoothed_counts(
    counts: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return occurrences per shape, singleton words per shape, and occurrences per byte.

    All use add-one smoothing to avoid zero probabilities.
    """
    group_key = when(col("is_word"), _shape_from_code()).otherwise(col("code"))
    totals = counts.groupBy("is_word", group_key).agg(
        F.sum("uses"), count_if(col("uses") == 1)
    )
    shape_counts = np.ones(_NUM_WORD_SHAPES)
    singleton_counts = np.ones(_NUM_WORD_SHAPES)
    byte_counts = np.ones(256)
    for is_word, code, count, n_singletons in totals.collect():
        if is_word:
            shape_counts[code] += count
            singleton_counts[code] += n_singletons
        else:
            byte_counts[code] += count
    return shape_counts, singleton_counts, byte_counts


def _shape_from_code() -> Column:
    return pmod("code", lit(_NUM_WORD_SHAPES)).cast("int")


def _word_codes(words: Spans) -> np.ndarray:
    """Hash each word so that its code modulo the number of shapes is the word's shape."""
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    first_bytes = data[words.starts]
    shapes = 2 * _SUFFIX_CLASS_BY_BYTE[data[words.ends - 1]] + (
        (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    )
    return hashes // _NUM_WORD_SHAPES * _NUM_WORD_SHAPES + shapes


def _tally(rows: Rows) -> Rows:
    """Yield word and byte counts, pre-aggregated per batch of chunks."""
    chunks = (b" ".join(row.text for row in chunk) for chunk in chunk_rows(rows))
    while texts := list(islice(chunks, _CHUNKS_PER_COUNT_BATCH)):
        codes = np.concatenate([_word_codes(split_words([text])) for text in texts])
        yield True, *np.unique(codes.view(np.int64), return_counts=True)
        byte_counts = sum(
            np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
        )
        yield False, np.arange(256), byte_counts


def _train_copy(
    rows: Rows, vocabulary: Broadcast, start: WindowNetwork
) -> tuple[int, np.ndarray]:
    """Train a copy of the network and return its word count and its state weighted by that count."""
    network = replace(start, state=start.state.copy())
    n_words = 0
    for chunk in chunk_rows(rows):
        examples = vocabulary.value.examples([row.text for row in chunk])
        network.learn(examples.contexts, examples.classes)
        n_words += len(examples.classes)
    return n_words, n_words * network.state.astype(np.float64)


def _add_copies(one: tuple, other: tuple) -> tuple[int, np.ndarray]:
    return one[0] + other[0], one[1] + other[1]


def _draft_scores(rows: Rows, shared: Broadcast) -> Rows:
    """Yield each text's score using byte fallback for unranked words, plus those distinct words."""
    vocabulary, network = shared.value
    for chunk in chunk_rows(rows):
        examples = vocabulary.examples([row.text for row in chunk])
        within_class = vocabulary.within_class(examples)
        scores = (
            network.log_probabilities(examples.contexts, examples.classes)
            + within_class
        )
        per_word = (
            scores,
            within_class,
            examples.codes.view(np.int64),
            examples.entries < _NUM_WORD_SHAPES,
        )
        for row, word_scores, log_probs, codes, is_fallback in zip(
            chunk, *map(examples.words.by_text, per_word)
        ):
            fallback_codes, first_indices, counts = np.unique(
                codes[is_fallback], return_index=True, return_counts=True
            )
            yield row.doc_id, len(word_scores), float(
                word_scores.sum()
            ), fallback_codes, counts, log_probs[is_fallback][first_indices]
