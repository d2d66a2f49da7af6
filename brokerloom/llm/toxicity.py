"""Compression-based toxicity classifier: toxic text compresses better with a dictionary trained on toxic text.

On raw text, noise dominates that signal. A toxic document is mostly ordinary words, so these fill both dictionaries,
and random substring matches outweigh the few informative words. Two steps isolate the signal:

- Texts are compressed over a word-level alphabet (Marton, Wu and Hellerstein, 2005). Each word and each of its stems
  is hashed to a fixed-width code, which prevents partial matches.
- Each class's Zstandard dictionary is trained on its documents, filtered to the class's discriminative codes.

Every window of a text is then compressed with both dictionaries. The bytes saved by the toxic dictionary are
calibrated to a probability by logistic regression, fitted on out-of-fold features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.llm.arrays import (
    MEGABYTE,
    chain_hash,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    slice_texts,
)
from brokerloom.llm.training import (
    CLASSES,
    SCORING_BYTES,
    collect_in_order,
    fit_logistic,
    sample_labelled,
    sigmoid,
    with_scores,
)

STEM_LENGTHS = (4, 6)
WINDOW_WORDS = 32
PASSAGE_WINDOWS = 16
DICTIONARY_BYTES = 64 * 1024
# Minimum log-likelihood ratio, against equal rates in both classes, for a code to be discriminative.
MIN_EVIDENCE = 9.0
MIN_ODDS_RATIO = 5.0
CALIBRATION_FOLDS = 4
SKETCH_SIZE = 16
# Zstandard stores a window uncompressed unless it achieves a minimum gain. This padding guarantees that gain.
PADDING = bytes(32)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"


class ToxicityModel(NamedTuple):
    """The non-toxic and toxic dictionaries, and the coefficients that calibrate the compression savings."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 4000,
    max_bytes_per_class: int = 8 * MEGABYTE,
) -> ToxicityModel:
    """Train on a sample of untruncated texts within both limits. ``labels`` has ``doc_id`` and ``label`` (1 = toxic).

    If the sample is empty or has no toxic examples, the model classifies every text as non-toxic.
    """
    sample = sample_labelled(docs, labels, max_rows_per_class)
    text_bytes = F.octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("ticket")
    )
    eligible = sample.rows.filter(text_bytes <= max_bytes_per_class).withColumn(
        "used", cumulative_bytes
    )
    texts, classes = collect_in_order(
        eligible.filter(F.col("used") <= max_bytes_per_class), "text"
    )
    return _fit_model(texts, classes, sample.weights(classes))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` as a whole is toxic, and ``predicted`` (0 or 1) to ``docs``.

    Rows are scored independently without a shuffle, so duplicates get the same score. A null or empty text saves no
    bytes and scores like any other text with no signal. Existing columns with these names are overwritten.
    """

    def predict_proba(texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _compression_features(texts, model.dictionaries) @ model.coefficients
        )

    return with_scores(docs, predict_proba, threshold)


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` classifies as toxic, leaving the columns unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def _fit_model(
    texts: pa.Array, classes: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    code_sets = list(_extract_code_sets(texts))
    prior = np.array([-1.0, 0.0, 0.0])
    features = np.zeros((len(texts), len(prior)))
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_idx, holdout_idx = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        dictionaries = _train_dictionaries(
            [code_sets[row] for row in train_idx], classes[train_idx]
        )
        for batch in slice_texts(texts.take(holdout_idx), SCORING_BYTES):
            features[holdout_idx[batch]] = _compression_features(
                texts.take(holdout_idx[batch]), dictionaries
            )
    return ToxicityModel(
        _train_dictionaries(code_sets, classes),
        fit_logistic(features, classes, weights, prior),
    )


def _extract_code_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the codes of each text's distinct words.

    A near-duplicate of an earlier text, detected by a bottom-k sketch of word trigrams, yields an empty array.
    Otherwise a few duplicates of one toxic text would make all its rare words look discriminative.
    """
    seen_hashes = set()
    for batch in slice_texts(texts, SCORING_BYTES):
        codes, lengths = _encode_words(texts[batch])
        for doc_codes in np.split(codes, np.cumsum(lengths)[:-1]):
            words = doc_codes[:, -1]
            sketch = set(
                np.sort(chain_hash(chain_hash(words[:-2], words[1:-1]), words[2:]))[
                    :SKETCH_SIZE
                ].tolist()
            )
            is_near_duplicate = 2 * len(sketch & seen_hashes) > len(sketch)
            seen_hashes |= sketch
            yield (
                words[:0]
                if is_near_duplicate
                else doc_codes[np.unique(words, return_index=True)[1]].ravel()
            )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of hash codes per word, and the word count of each text."""
    words = split_words(texts)
    normalised = pc.utf8_trim(pc.utf8_lower(words.spellings), PUNCTUATION)
    forms = [
        *(pc.utf8_slice_codeunits(normalised, 0, length) for length in STEM_LENGTHS),
        normalised,
    ]
    return (
        np.column_stack([hash_strings(form, seed) for seed, form in enumerate(forms)])[
            words.codes
        ],
        words.lengths,
    )


def _train_dictionaries(
    code_sets: list[np.ndarray], classes: np.ndarray
) -> tuple[bytes, bytes]:
    by_class = [
        [codes for codes, doc_label in zip(code_sets, classes) if doc_label == label]
        for label in CLASSES
    ]
    pooled = [np.concatenate([np.empty(0, np.uint64), *docs]) for docs in by_class]
    for codes in pooled:
        codes.sort()
    dictionaries = []
    for docs, class_codes, other_codes in zip(by_class, pooled, reversed(pooled)):
        selected = _find_discriminative_codes(class_codes, other_codes)
        samples = [
            sample
            for codes in docs
            if (sample := codes[_count_occurrences(selected, codes) > 0].tobytes())
        ]
        try:
            trained = zstandard.train_dictionary(
                DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
            )
            dictionaries.append(trained.as_bytes())
        except zstandard.ZstdError:
            # Too few samples to train on, so fall back to the selected codes as a raw dictionary.
            dictionaries.append(selected.tobytes())
    return tuple(dictionaries)


def _find_discriminative_codes(
    class_codes: np.ndarray, other_codes: np.ndarray
) -> np.ndarray:
    """Return the codes that are strongly and significantly overrepresented in the first of two sorted arrays."""
    if not len(class_codes) or not len(other_codes):
        return class_codes[:0]
    is_run_start = run_start_mask(class_codes)
    # Skip codes that occur only once, as they provide no evidence.
    codes = class_codes[:-1][is_run_start[:-1] & ~is_run_start[1:]]
    n_class = _count_occurrences(class_codes, codes)
    n_other = _count_occurrences(other_codes, codes)
    pooled_rate = (n_class + n_other) / (len(class_codes) + len(other_codes))
    class_rate = n_class / len(class_codes)
    other_rate = n_other / len(other_codes)
    llr = n_class * np.log(class_rate / pooled_rate) + n_other * np.log(
        np.maximum(other_rate, 1e-30) / pooled_rate
    )
    return codes[(llr >= MIN_EVIDENCE) & (class_rate >= MIN_ODDS_RATIO * other_rate)]


def _count_occurrences(sorted_codes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_codes, codes, "right") - np.searchsorted(
        sorted_codes, codes
    )


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    # The greedy strategy checks every position. Faster strategies skip ahead in high-entropy data like these codes.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=3,
        window_log=17,
        hash_log=15,
        chain_log=15,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary.ljust(8))
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _compression_features(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return, per text, an intercept and the toxic dictionary's best passage and window savings (arcsinh-scaled).

    Passages are compared instead of whole texts so that a long clean text does not dilute a toxic section.
    """
    codes, lengths = _encode_words(texts)
    n_windows = np.maximum(1, -(-lengths // WINDOW_WORDS))
    word_offsets = lengths_to_offsets(lengths)
    window_idx = concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = np.repeat(word_offsets[:-1], n_windows) + WINDOW_WORDS * window_idx
    stops = np.minimum(starts + WINDOW_WORDS, np.repeat(word_offsets[1:], n_windows))
    windows = [
        PADDING + codes[start:stop].tobytes() + PADDING
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    clean_sizes, toxic_sizes = (
        _compressed_sizes(windows, dictionary) for dictionary in dictionaries
    )

    prefix_sums = lengths_to_offsets(clean_sizes - toxic_sizes)
    doc_starts = lengths_to_offsets(n_windows)[:-1]
    savings = (
        prefix_sums[1:]
        - prefix_sums[
            np.arange(len(windows)) - np.minimum(window_idx, PASSAGE_WINDOWS - 1)
        ]
    )
    best_passage = np.maximum.reduceat(savings, doc_starts) / np.minimum(
        lengths / WINDOW_WORDS + 1, PASSAGE_WINDOWS
    )
    best_window = (
        np.maximum.reduceat(clean_sizes - toxic_sizes, doc_starts) / codes.itemsize
    )
    return np.column_stack(
        [np.ones(len(texts)), np.arcsinh(best_passage), np.arcsinh(best_window)]
    )
