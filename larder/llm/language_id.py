"""Language identification using one character-level Kneser-Ney model per language.

The predicted language is the one with the lowest cross-entropy (bits per character). Each model is calibrated on
held-out texts to estimate its typical cross-entropy, and texts that score far above it are rejected as outliers.
"""

import pickle
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import combine, mix64, offsets_of, rolling_hashes
from larder.llm.corpus import select_id_and_text
from larder.llm.hash_arrays import HashArray
from larder.llm.kneser_ney import (
    BEGIN,
    END,
    NgramTable,
    Sentences,
    count_of_counts,
    finalize_counts,
    count_ngrams,
)
from larder.llm.tasks import map_text_chunks, ship_library

UNDETERMINED = "und"
# Together with the sample size, this limits the total size of the models that are collected and broadcast.
MAX_LANGUAGES = 512

_CHUNK_BYTES = 2 << 20
_MIN_SAMPLE_DOCUMENTS = 50
_CALIBRATION_STEP = 5
# Above roughly this many characters, variance between texts comes more from topic than from sampling noise.
_VARIANCE_SATURATION_LENGTH = 400
_MIN_SPREAD = 1.0
# There are no relevant letters or marks above the Unicode ideographic planes.
_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language.

    ``usual_bits`` is the median held-out cross-entropy, and ``limit`` is the rejection threshold for
    :func:`_outlier_score`.
    """

    language: str
    orders: tuple[NgramTable, ...]
    usual_bits: float
    limit: float


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 1_000_000,
    rejection_rate: float = 0.005,
) -> list[CharacterModel]:
    """Train one model per non-null ``lang`` on whole texts, sampled by hash until they total ``sample_bytes``.

    The threshold is calibrated to reject about ``rejection_rate`` of in-language texts. A language with too few
    texts for a holdout set rejects nothing. Null and empty texts are ignored, and duplicates count once.
    """
    is_valid = F.col("lang").isNotNull() & (F.octet_length("text") > 0)
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).where(is_valid)
    fraction = F.greatest(
        2 * sample_bytes / F.sum(F.octet_length("text")),
        _MIN_SAMPLE_DOCUMENTS / F.count("*"),
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    cutoffs = (
        hashed.groupBy("lang")
        .agg(F.greatest(fraction, F.min("draw")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it does not seem to name languages"
        )
    if not cutoffs:
        return []
    cutoff = F.create_map(*(F.lit(value) for row in cutoffs for value in row))[
        F.col("lang")
    ]

    def fit(rows: pa.Table) -> pa.Table:
        texts = rows["text"].take(
            np.unique(rows["draw"].to_numpy(), return_index=True)[1]
        )
        count = np.searchsorted(
            offsets_of(pc.binary_length(texts).to_numpy())[:-1], sample_bytes
        )
        model = _train_calibrated_model(
            rows["lang"][0].as_py(), _decode_texts(texts[:count]), order, rejection_rate
        )
        return pa.table({"model": [pickle.dumps(model)]})

    ship_library(docs.sparkSession)
    models_df = (
        hashed.where(F.col("draw") <= cutoff)
        .groupBy("lang")
        .applyInArrow(fit, "model binary")
    )
    return sorted(
        (pickle.loads(row.model) for row in models_df.collect()),
        key=lambda model: model.language,
    )


def identify_languages(docs: DataFrame, models: Sequence[CharacterModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected`` for each input row.

    ``lang_pred`` is the best-fitting language for the whole text, with ties broken by name. ``rejected`` is true
    if even that language fits too poorly to be reliable. ``score`` is a confidence from 0 to 1 that decreases when
    another language fits almost as well or the rejection threshold is exceeded. Texts that are null or contain no
    letters are labelled ``und`` and rejected with score 0, as are all texts if ``models`` is empty. Does not shuffle.
    """
    bc_models = docs.sparkSession.sparkContext.broadcast(list(models))
    schema = "doc_id long, lang_pred string, score double, bits_per_char double, rejected boolean"
    return map_text_chunks(
        select_id_and_text(docs),
        lambda batch: _identify_batch(bc_models.value, batch),
        schema,
        _CHUNK_BYTES,
    )


def _identify_batch(
    models: list[CharacterModel], batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = _decode_texts(batch["text"])
    is_scorable = np.array(
        [bool(models) and any(map(str.isalpha, text)) for text in texts]
    )
    best_idx, (score, best_bits, outlier_ratio) = np.zeros(len(texts), int), np.zeros(
        (3, len(texts))
    )
    if is_scorable.any():
        bits, lengths = _cross_entropies([model.orders for model in models], texts)
        best_idx = bits.argmin(axis=0)
        best_bits = bits.min(axis=0)
        median_bits, threshold = np.array(
            [(model.usual_bits, model.limit) for model in models]
        )[best_idx].T
        outlier_ratio = _outlier_score(best_bits, lengths, median_bits) / threshold
        # Overlapping n-grams are correlated, so divide the log-likelihood by the order to avoid overconfidence.
        normalizer = np.exp2((best_bits - bits) * lengths / len(models[0].orders)).sum(
            axis=0
        )
        score = 1 / normalizer / np.maximum(outlier_ratio, 1) ** 2
    labels = pa.array([*(model.language for model in models), UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(np.where(is_scorable, best_idx, len(models))),
            "score": np.where(is_scorable, score, 0.0),
            "bits_per_char": pa.array(best_bits, mask=~is_scorable),
            "rejected": ~is_scorable | (outlier_ratio > 1),
        }
    )


def _train_calibrated_model(
    language: str, texts: list[str], order: int, rejection_rate: float
) -> CharacterModel:
    median_bits, threshold = 0.0, np.inf
    if len(texts) > _CALIBRATION_STEP**2:
        train_texts = [
            text for index, text in enumerate(texts) if index % _CALIBRATION_STEP
        ]
        (bits,), lengths = _cross_entropies(
            [_build_ngram_tables(train_texts, order)], texts[::_CALIBRATION_STEP]
        )
        median_bits = float(np.median(bits))
        scores = _outlier_score(bits, lengths, median_bits)
        sigma = max(np.median(np.abs(scores)) / NormalDist().inv_cdf(0.75), _MIN_SPREAD)
        threshold = max(
            np.quantile(scores, 1 - rejection_rate),
            NormalDist(0, sigma).inv_cdf(1 - rejection_rate),
        )
    return CharacterModel(
        language, _build_ngram_tables(texts, order), median_bits, float(threshold)
    )


def _outlier_score(
    bits: np.ndarray, lengths: np.ndarray, median_bits: np.ndarray | float
) -> np.ndarray:
    """Return the bits per character above the median, normalized for the higher variance of short texts."""
    return (bits - median_bits) / np.sqrt(1 / lengths + 1 / _VARIANCE_SATURATION_LENGTH)


def _build_ngram_tables(texts: list[str], order: int) -> tuple[NgramTable, ...]:
    sentences = _normalize_characters(texts)
    tables = []
    for length in range(order, 0, -1):
        keys, sums = count_ngrams(sentences, length, tables[0] if tables else None)
        rows = finalize_counts(sums)
        tables.insert(
            0, NgramTable(HashArray.of(keys, rows), tuple(count_of_counts(rows)))
        )
    return tuple(tables)


def _cross_entropies(
    models: list[tuple[NgramTable, ...]], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character by model and text, and the text lengths. N-grams are deduplicated before lookup."""
    sentences = _normalize_characters(texts)
    order = len(models[0])
    padded = np.concatenate([np.full(order - 1, END), sentences.tokens])
    encoded = pa.array(rolling_hashes(padded, order)).dictionary_encode()
    window_ids = encoded.indices.to_numpy().astype(np.intp)
    window_starts = np.empty(len(encoded.dictionary), np.intp)
    window_starts[window_ids] = np.arange(len(window_ids))
    *history, token = (padded[window_starts + shift] for shift in range(order))
    contexts = [reduce(combine, history[-length:]) for length in range(1, order)]
    ngrams = [
        np.unique(keys, return_inverse=True)
        for keys in [token, *(combine(keys, token) for keys in contexts)]
    ]
    contexts = [np.unique(keys, return_inverse=True) for keys in contexts]

    def lookup_rows(
        ngram_table: NgramTable, encoded_keys: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        return ngram_table.table.lookup(encoded_keys[0]).take(encoded_keys[1], axis=0)

    lengths = np.diff(sentences.bounds) - 1
    total_bits = []
    for tables in models:
        unigrams = lookup_rows(tables[0], ngrams[0])
        # Out-of-vocabulary characters split the probability mass of the single unknown token.
        probability = tables[0].unigram_probability(unigrams) / np.where(
            unigrams.any(axis=1), 1, _CODE_POINTS
        )
        for lower, higher, context, ngram in zip(
            tables, tables[1:], contexts, ngrams[1:]
        ):
            probability = higher.probability(
                lookup_rows(higher, ngram), lookup_rows(lower, context), probability
            )
        bits = np.where(token == BEGIN, 0, -np.log2(probability))
        total_bits.append(np.add.reduceat(bits.take(window_ids), sentences.bounds[:-1]))
    return np.array(total_bits) / lengths, lengths


def _normalize_characters(texts: list[str]) -> Sentences:
    """Tokenize into lowercase letters and marks, collapsing each run of other characters to a single space."""
    codes = np.frombuffer(
        "".join(f"^ {text} $" for text in texts).encode("utf-32-le"), np.uint32
    )
    tokens = _character_hash_table().take(codes, mode="clip")
    bounds = offsets_of([len(text) + 4 for text in texts])
    tokens[bounds[:-1]], tokens[bounds[1:] - 1] = BEGIN, END
    is_space = tokens == _character_hash_table()[ord(" ")]
    tokens = tokens[~(is_space & np.roll(is_space, 1))]
    return Sentences(tokens, np.append(np.flatnonzero(tokens == BEGIN), len(tokens)))


@cache
def _character_hash_table() -> np.ndarray:
    characters = map(chr, range(_CODE_POINTS))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return mix64(np.fromiter(map(ord, normalized), np.uint64))


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
