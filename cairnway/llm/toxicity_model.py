"""Multiple-instance toxicity classifier based on the string subsequence kernel.

Each labelled sentence or document is a bag of words. A clean text contains no toxic words, and a
toxic text contains at least one (Andrews, Tsochantaridis and Hofmann, "Support vector machines for
multiple-instance learning", 2002). A kernel machine learns to separate toxic from clean words, and
logistic regression maps the margins of a text's words to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cairnway.llm.arrays import (
    SparseMatrix,
    TokenizedTexts,
    offsets,
    concatenate_ranges,
    run_starts,
    sum_by_group,
)
from cairnway.llm.optimisers import fit_logistic, sigmoid
from cairnway.llm.string_kernel import KernelMachine, Landmarks, SubsequenceKernel

# Minimum number of consecutive single-character tokens treated as one spaced-out word.
_MIN_SPACED_LETTERS = 3
# Assumed ratio of a toxic word's frequency in toxic texts to its frequency in clean texts.
_ENRICHMENT = 50.0
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Hard negative mining: each refit adds the clean words with the highest loss.
_TRAINING_ROUNDS = 3
_NEGATIVES_PER_ROUND = 2500
_MAX_TOXIC_WORDS = 3000
# Number of top word margins used as features, in addition to the density of high-margin words.
_TOP_MARGINS = 3


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        kernel: SubsequenceKernel,
        num_landmarks: int,
        cost: float,
    ) -> ToxicityModel:
        """Fit the model. All scores are 0 without toxic examples, and near 1 without clean ones."""
        words = normalise_words(texts)
        # Release the memory Arrow retains after tokenisation so that NumPy can use it.
        pa.default_memory_pool().release_unused()
        toxic_counts, clean_counts = _context_counts(words, labels)
        toxic_ids = _select_toxic_words(words, labels, toxic_counts, clean_counts)[
            :_MAX_TOXIC_WORDS
        ]
        clean_counts[toxic_ids] = 0
        machine = _fit_kernel_machine(
            words.vocabulary,
            toxic_ids,
            toxic_counts,
            clean_counts,
            kernel,
            num_landmarks,
            cost,
        )
        features = _toxicity_features(words, machine)
        weights, intercept = fit_logistic(
            SparseMatrix.of(features), features.shape[1], labels, 0.1
        )
        return cls(machine, weights, intercept if labels.any() else -np.inf)

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _toxicity_features(normalise_words(texts), self.machine)
        return pa.array(sigmoid(features @ self.weights + self.intercept))


def normalise_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts, lowercase the tokens, strip punctuation and join spaced-out letters."""
    raw = TokenizedTexts.of(texts)
    vocabulary = pc.utf8_lower(raw.vocabulary)
    non_alnum_mask = pc.invert(pc.utf8_is_alnum(vocabulary))
    stripped = pc.replace_substring_regex(
        vocabulary.filter(non_alnum_mask), r"[^\pL\pM\pN]+", ""
    )
    vocabulary = pc.replace_with_mask(vocabulary, non_alnum_mask, stripped)

    letter_positions = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[raw.tokens]
    )
    text_ids = np.searchsorted(offsets(raw.counts), letter_positions, "right")
    starts = run_starts(letter_positions - np.arange(len(letter_positions)) + text_ids)
    lengths = np.diff(starts, append=len(letter_positions))
    word_starts = letter_positions[starts[lengths >= _MIN_SPACED_LETTERS]]
    lengths = lengths[lengths >= _MIN_SPACED_LETTERS]
    letters = vocabulary.take(raw.tokens[concatenate_ranges(word_starts, lengths)])
    letter_runs = pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), letters
    )
    joined = pc.binary_join(letter_runs, pa.scalar("", vocabulary.type))

    tokens = raw.tokens.copy()
    tokens[word_starts] = len(vocabulary) + np.arange(len(word_starts))
    encoded = pa.concat_arrays([vocabulary, joined]).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[tokens], raw.counts
    )


def _context_counts(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each word's distinct preceding words, separately for toxic and clean texts.

    Unlike raw term frequencies, these counts are not inflated by duplicate texts or passages.
    """
    vocab_size = len(words.vocabulary)
    previous = np.roll(words.tokens, 1)
    previous[offsets(words.counts)[:-1][words.counts > 0]] = vocab_size
    is_toxic = np.repeat(labels > 0, words.counts)

    def count_contexts(mask: np.ndarray) -> np.ndarray:
        bigrams = words.tokens[mask] * np.int64(vocab_size + 1)
        bigrams += previous[mask]
        bigrams.sort()
        return np.bincount(
            bigrams[run_starts(bigrams)] // (vocab_size + 1), minlength=vocab_size
        )

    return count_contexts(is_toxic), count_contexts(~is_toxic)


def _select_toxic_words(
    words: TokenizedTexts,
    labels: np.ndarray,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
) -> np.ndarray:
    """Return the vocabulary ids of likely toxic words, most frequent first.

    A word is selected if it or its stem is significantly overrepresented in toxic texts. A toxic
    text with no such word contributes its highest-scoring word, if the log odds are positive.
    """
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    log_normaliser = np.log(_ENRICHMENT * toxic_fraction + 1 - toxic_fraction)
    word_log_odds = (
        toxic_counts * (np.log(_ENRICHMENT) - log_normaliser)
        - clean_counts * log_normaliser
    )
    log_odds = word_log_odds.copy()
    for length in _STEM_LENGTHS:
        padded = pc.utf8_rpad(words.vocabulary, length)
        stems = (
            pc.utf8_slice_codeunits(padded, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        log_odds = np.maximum(
            log_odds, sum_by_group(stems, word_log_odds, len(word_log_odds))[stems]
        )
    log_odds[word_log_odds <= 0] = -np.inf

    selected = log_odds > np.log(len(word_log_odds) + 1)
    text_offsets = offsets(words.counts)
    for i in np.flatnonzero((labels > 0) & (words.counts > 0)):
        tokens = words.tokens[text_offsets[i] : text_offsets[i + 1]]
        top_token = tokens[np.argmax(log_odds[tokens])]
        selected[top_token] = log_odds[top_token] > 0
    return _argsort_by_count(np.where(selected, toxic_counts, 0))


def _argsort_by_count(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 0)]


def _fit_kernel_machine(
    vocabulary: pa.Array,
    toxic_ids: np.ndarray,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    kernel: SubsequenceKernel,
    num_landmarks: int,
    cost: float,
) -> KernelMachine:
    """Fit with hard negative mining. Up to half the landmarks are toxic, the rest hard negatives."""
    positives = vocabulary.take(toxic_ids).to_pylist()
    obfuscations = _generate_obfuscations(positives)
    positive_costs = np.concatenate(
        [np.sqrt(toxic_counts[toxic_ids]), np.full(len(obfuscations), 0.1)]
    )
    clean_ids = _argsort_by_count(clean_counts)
    negatives = vocabulary.take(clean_ids).to_pylist()
    negative_costs = np.sqrt(clean_counts[clean_ids])

    toxic_landmarks = positives[: num_landmarks // 2]
    similarity = Landmarks(kernel, toxic_landmarks).weighted_sums(
        negatives, np.ones(len(toxic_landmarks))
    )
    hard_indices = _argsort_by_count(similarity)[:_NEGATIVES_PER_ROUND]
    for rounds_left in reversed(range(_TRAINING_ROUNDS)):
        hard_negatives = [negatives[i] for i in hard_indices]
        machine = KernelMachine.fit(
            Landmarks(
                kernel,
                toxic_landmarks
                + hard_negatives[: num_landmarks - len(toxic_landmarks)],
            ),
            positives + obfuscations + hard_negatives,
            np.repeat([1.0, -1.0], [len(positive_costs), len(hard_negatives)]),
            cost * np.concatenate([positive_costs, negative_costs[hard_indices]]),
        )
        if rounds_left:
            losses = negative_costs * np.maximum(0, 1 + machine.margins(negatives)) ** 2
            hard_indices = np.union1d(
                hard_indices, _argsort_by_count(losses)[:_NEGATIVES_PER_ROUND]
            )
            hard_indices = hard_indices[
                np.argsort(-losses[hard_indices], kind="stable")
            ]
    return machine


def _generate_obfuscations(words: list[str]) -> list[str]:
    """Generate variants of each word by inserting an asterisk or doubling a character."""
    rng, variants = Random(0), []
    for word in words:
        for i in rng.sample(range(1, len(word)), min(2, max(0, len(word) - 1))):
            variants += [f"{word[:i]}*{word[i:]}", word[: i + 1] + word[i:]]
    return variants


def _toxicity_features(words: TokenizedTexts, machine: KernelMachine) -> np.ndarray:
    """Build per-text features: the top word toxicity scores and the density of toxic words."""
    margins = machine.margins(words.vocabulary.to_pylist())
    word_scores = np.clip(margins + 0.5, 0, 1)
    positions = np.flatnonzero((word_scores > 0)[words.tokens])
    text_ids = np.searchsorted(offsets(words.counts), positions, "right") - 1
    scores = word_scores[words.tokens[positions]]
    scores = scores[np.lexsort((-scores, text_ids))]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)

    features = np.zeros((len(words.counts), _TOP_MARGINS + 1))
    top_mask = ranks < _TOP_MARGINS
    features[text_ids[top_mask], ranks[top_mask]] = scores[top_mask]
    density_pct = (
        100
        * sum_by_group(text_ids, scores**2, len(words.counts))
        / np.maximum(words.counts, 1)
    )
    features[:, -1] = np.tanh(density_pct)
    return features
