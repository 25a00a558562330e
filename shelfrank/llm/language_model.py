"""A linear softmax language classifier over mean-pooled hashed subword embeddings (based on Joulin et al., 2017).

The model is trained by stochastic gradient descent on snippets ranging from one word to a few sentences, then
calibrated on held-out examples. Temperature scaling converts its logits to probabilities, and a confidence threshold
keeps the error rate among accepted texts within a configured limit.
"""

import random
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np

from shelfrank.llm.texts import TEXT_CHUNK_LENGTH
from shelfrank.settings import SEED

UNDETERMINED = "und"
# Maximum character n-gram length, including word boundary markers.
MAX_SUBWORD_LENGTH = 4
# Unicode has no letters beyond its fourth plane.
LETTER_RANGE = 0x40000
# Fibonacci hashing: an odd constant near 2^32 divided by the golden ratio distributes hashes evenly.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_SNIPPET_WORDS = 64
# Hold out one in CALIBRATION_EVERY examples per language, and sample CALIBRATION_SNIPPETS snippets in total from them.
CALIBRATION_EVERY, CALIBRATION_SNIPPETS = 5, 3000
TEMPERATURES = np.geomspace(0.125, 8, 49)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled rows to collect, split equally across languages.
        excerpt_chars: Maximum length of the excerpt taken from a random offset in each text.
        bucket_bits: Subwords are hashed into ``2**bucket_bits`` embedding buckets.
        dimensions: Embedding size.
        steps_per_language: Number of SGD steps per language, each on one snippet.
        learning_rate: Initial learning rate, which decays linearly to zero.
        max_error: Maximum error rate among accepted calibration snippets.
        seed: Random seed for sampling, weight initialisation and snippet generation.
    """

    max_examples: int = 8000
    excerpt_chars: int = 1000
    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_language: int = 4000
    learning_rate: float = 0.5
    max_error: float = 0.01
    seed: int = SEED


class LanguageModel:
    """A classifier trained on ``examples``, a mapping of language to texts. If empty, the model has no languages."""

    def __init__(
        self,
        examples: Mapping[str, Sequence[str]],
        config: TrainingConfig = TrainingConfig(),
    ):
        self.languages = sorted(examples)
        self.bucket_bits = config.bucket_bits
        self.is_letter, self.folded = _build_character_tables()
        # Zero-initialise the embeddings so that subwords unseen in training do not favour any language.
        self.embeddings = np.zeros(
            (2**config.bucket_bits, config.dimensions), np.float32
        )
        shape = (config.dimensions, len(self.languages))
        self.weights = np.random.default_rng(config.seed).standard_normal(
            shape, np.float32
        )
        self.temperature, self.threshold = 1.0, 1.0
        if not self.languages:
            return

        rng = random.Random(config.seed)
        train, held_out = zip(
            *(
                _split_train_calibration(examples[language], rng)
                for language in self.languages
            )
        )
        n_steps = config.steps_per_language * len(self.languages)
        self._descend(
            _generate_snippets(train, rng),
            np.linspace(config.learning_rate, 0, n_steps, dtype=np.float32),
        )
        self._calibrate(
            islice(_generate_snippets(held_out, rng), CALIBRATION_SNIPPETS),
            config.max_error,
        )

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the full text's most likely language, its probability, and whether it is rejected as too uncertain."""
        logits = self._logits(text)
        if logits is None:
            return UNDETERMINED, 0.0, True
        probabilities = _softmax(logits / self.temperature)
        label = probabilities.argmax()
        return (
            self.languages[label],
            float(probabilities[label]),
            bool(probabilities[label] < self.threshold),
        )

    def subwords(self, text: str) -> np.ndarray:
        """Return the hash bucket of each subword occurrence, ignoring case. Empty if the text has no letters."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        if not self.is_letter.take(code_points, mode="clip").any():
            return np.zeros(0, np.uint32)
        folded_codes = self.folded.take(code_points, mode="clip")
        in_word = folded_codes != 0
        hashes = (folded_codes + 1) * HASH_MULTIPLIER
        subword_hashes = [hashes[in_word]]
        is_subword = in_word[:-1] | in_word[1:]
        for length in range(2, MAX_SUBWORD_LENGTH + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ folded_codes[length - 1 :]
            ) * HASH_MULTIPLIER
            subword_hashes.append(hashes[is_subword])
            is_subword = is_subword[:-1] & in_word[length - 1 : -1]
        return np.concatenate(subword_hashes) >> (32 - self.bucket_bits)

    def _logits(self, text: str) -> np.ndarray | None:
        embedding_sum = np.zeros(len(self.weights))
        n_subwords = 0
        # Chunk by length because some scripts have no whitespace. An occasional split word barely affects the mean.
        for start in range(0, len(text), TEXT_CHUNK_LENGTH):
            subwords = self.subwords(text[start : start + TEXT_CHUNK_LENGTH])
            embedding_sum += np.ones(len(subwords), np.float32) @ self.embeddings.take(
                subwords, axis=0
            )
            n_subwords += len(subwords)
        return (
            embedding_sum / n_subwords @ self.weights
            if n_subwords and self.languages
            else None
        )

    def _descend(
        self, snippets: Iterator[tuple[int, str]], learning_rates: np.ndarray
    ) -> None:
        """Run one SGD step on the cross-entropy loss for each learning rate in the schedule."""
        for learning_rate, (label, snippet) in zip(learning_rates, snippets):
            buckets, counts = np.unique(self.subwords(snippet), return_counts=True)
            frequencies = counts.astype(np.float32) / max(int(counts.sum()), 1)
            mean_embedding = frequencies @ self.embeddings[buckets]
            grad_logits = _softmax(mean_embedding @ self.weights)
            grad_logits[label] -= 1
            self.embeddings[buckets] -= np.outer(
                frequencies, learning_rate * (self.weights @ grad_logits)
            )
            self.weights -= np.outer(mean_embedding, learning_rate * grad_logits)

    def _calibrate(self, snippets: Iterator[tuple[int, str]], max_error: float) -> None:
        # Text in an unknown script scores near chance, so the minimum threshold is the midpoint between chance and 1.
        self.threshold = (1 + 1 / len(self.languages)) / 2
        scored = [
            (label, logits)
            for label, snippet in snippets
            if (logits := self._logits(snippet)) is not None
        ]
        if not scored:
            return
        labels, logits = map(np.array, zip(*scored))

        def log_loss(temperature: float) -> float:
            return -np.log(
                _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
            ).mean()

        self.temperature = float(min(TEMPERATURES, key=log_loss))
        scores = _softmax(logits / self.temperature).max(axis=1)
        is_error = logits.argmax(axis=1) != labels
        self.threshold = max(
            self.threshold, find_rejection_threshold(scores, is_error, max_error)
        )


def find_rejection_threshold(
    scores: np.ndarray, is_error: np.ndarray, max_error: float
) -> float:
    """Return the lowest score threshold that keeps the error rate of accepted predictions within ``max_error``.

    Return 0 if all predictions can be accepted. Label noise can make the target unreachable, so the error rate of the
    more confident half is treated as label noise and added to ``max_error``.
    """
    descending_order = np.argsort(-scores, kind="stable")
    error_rates = np.cumsum(is_error[descending_order]) / np.arange(1, len(scores) + 1)
    cutoff = np.flatnonzero(error_rates <= max_error + error_rates[len(scores) // 2])[
        -1
    ]
    return 0.0 if cutoff == len(scores) - 1 else float(scores[descending_order[cutoff]])


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: an is-letter flag, and the lowercase code (0 unless a letter or mark)."""
    characters = list(map(chr, range(LETTER_RANGE)))
    folded = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in characters
    ]
    return np.array([char.isalpha() for char in characters]), np.array(
        folded, np.uint32
    )


def _split_train_calibration(
    texts: Sequence[str], rng: random.Random
) -> tuple[list[str], list[str]]:
    """Split one language's distinct texts into training and calibration sets.

    If there are too few texts to hold any out, all of them are used for both.
    """
    shuffled = sorted(set(texts))
    rng.shuffle(shuffled)
    n_held_out = len(shuffled) // CALIBRATION_EVERY
    return shuffled[n_held_out:], shuffled[:n_held_out] or shuffled


def _generate_snippets(
    texts_by_label: Sequence[Sequence[str]], rng: random.Random
) -> Iterator[tuple[int, str]]:
    """Yield (label, snippet) pairs indefinitely, round-robin across languages, with log-uniform snippet lengths."""
    while True:
        for label, texts in enumerate(texts_by_label):
            words = rng.choice(texts).split()
            length = round(MAX_SNIPPET_WORDS ** rng.random())
            start = rng.randint(0, max(len(words) - length, 0))
            yield label, " ".join(words[start : start + length])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
