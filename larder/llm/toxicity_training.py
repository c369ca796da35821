"""Learn a corpus-specific insult lexicon and calibrate the toxicity score from labelled documents."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.corpus import select_id_and_text
from larder.llm.toxicity import ToxicityModel, toxicity_features, score_toxicity
from larder.llm.toxicity_grammar import Kind
from larder.llm.workspace import Workspace, lean_jobs

STEM_LENGTHS = range(4, 9)
# Minimum log-likelihood ratio for a lexicon entry. About one word in a million reaches it by chance.
SIGNIFICANCE_THRESHOLD = 12.0
# Minimum lift for each kind: an entry's frequency in toxic texts relative to clean ones.
LIFT_THRESHOLDS = {Kind.INSULT: 80.0, Kind.RUDE: 16.0}

_WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*+"
_PROBES = 8
_PRIOR_PRECISION = 0.5
_DESCENT_SWEEPS = 200


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> ToxicityModel:
    """Train a model on up to ``sample_size`` documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    Sampling is hash-based and bounds the amount of data broadcast or collected. Rows with a null id or label
    are ignored, and conflicting labels resolve to toxic. Returns the untrained model unless both classes occur.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    labelled = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .repartition("doc_id")
    )
    with Workspace() as workspace, lean_jobs(docs.sparkSession):
        deduplicated = labelled.groupBy("doc_id", "toxic").agg(
            F.max("text").alias("text")
        )
        normalized_text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
        sample = workspace.save(
            deduplicated.withColumn(
                "words", F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0)
            )
        )
        sample = sample.join(
            F.broadcast(workspace.save(_find_near_duplicates(sample))),
            "doc_id",
            "left_anti",
        )
        model = _learn_lexicon(workspace.save(_count_document_frequencies(sample)))
        scored = score_toxicity(sample, model).join(
            sample.select("doc_id", "toxic"), "doc_id"
        )
        examples = np.array(scored.select("toxic", *toxicity_features()).collect())
    if not len(examples) or len(set(examples[:, 0])) < 2:
        return ToxicityModel()
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            examples[:, 1:], examples[:, 0], np.array(model.coefficients)
        ),
    )


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the ids of documents that are near-duplicates of earlier ones.

    If these were kept, every rare word in a heavily duplicated toxic text would be learned as an insult.
    """
    words = F.col("words")
    trigram_hashes = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    min_hashes = sample.select(
        "doc_id",
        F.explode(F.slice(F.sort_array(trigram_hashes), 1, _PROBES)).alias("probe"),
    )
    seen_before = F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("probe"))
    overlap_ratios = (
        min_hashes.withColumn("seen", seen_before.cast("int"))
        .groupBy("doc_id")
        .agg(F.avg("seen").alias("seen"))
    )
    return overlap_ratios.where(F.col("seen") >= 0.5).select("doc_id")


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``word``."""
    doc_words = sample.select(
        "toxic", F.explode(F.array_distinct("words")).alias("word")
    )
    return doc_words.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )


def _learn_lexicon(counts: DataFrame) -> ToxicityModel:
    """Greedily select words, then stems (longest first), counting only occurrences no selected entry covers."""
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return ToxicityModel()
    base_rate = total_toxic / (total_toxic + total_clean)
    candidates = (
        counts.select(
            "toxic", "clean", F.inline(_candidate_lexicon_entries(F.col("word")))
        )
        .groupBy("entry", "is_stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") * -math.log(base_rate) >= SIGNIFICANCE_THRESHOLD)
        .where(
            F.col("toxic") / total_toxic
            >= min(LIFT_THRESHOLDS.values()) * F.col("clean") / total_clean
        )
    )
    counts_by_entry = {
        (row.entry, row.is_stem): np.array([row.toxic, row.clean])
        for row in candidates.collect()
    }
    model = ToxicityModel()
    for entry, is_stem in sorted(
        counts_by_entry, key=lambda candidate: (candidate[1], -len(candidate[0]))
    ):
        n_toxic, n_clean = observed = counts_by_entry[entry, is_stem]
        log_likelihood_ratio = sum(
            count * math.log(count / observed.sum() / rate)
            for count, rate in zip(observed, (base_rate, 1 - base_rate))
            if count
        )
        kinds = [
            kind
            for kind, lift in LIFT_THRESHOLDS.items()
            if n_toxic / total_toxic >= lift * n_clean / total_clean
        ]
        if log_likelihood_ratio >= SIGNIFICANCE_THRESHOLD and kinds:
            (model.stems if is_stem else model.words)[entry] = kinds[0]
            for prefix_key in counts_by_entry.keys() & {
                (entry[:length], True) for length in range(len(entry))
            }:
                counts_by_entry[prefix_key] -= observed
    return model


def _candidate_lexicon_entries(word: Column) -> Column:
    """Return the lexicon entries that would match ``word``: its prefixes and the word itself."""
    lengths = F.filter(
        F.lit(list(STEM_LENGTHS)), lambda length: length < F.length(word)
    )
    stems = F.transform(
        lengths,
        lambda n: F.struct(
            F.left(word, n).alias("entry"), F.lit(True).alias("is_stem")
        ),
    )
    return F.array_append(
        stems, F.struct(word.alias("entry"), F.lit(False).alias("is_stem"))
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by coordinate descent, regularized towards the untrained model's ``prior``.

    All coefficients except the intercept are kept non-negative, so a larger feature value never lowers the score.
    """
    coefficients = prior.copy()
    for _ in range(_DESCENT_SWEEPS):
        for index, feature in enumerate(features.T):
            score = (1 + np.tanh(features @ coefficients / 2)) / 2
            gradient = feature @ (score - labels) + _PRIOR_PRECISION * (
                coefficients[index] - prior[index]
            )
            step = np.clip(
                gradient / (feature**2 @ (score * (1 - score)) + _PRIOR_PRECISION),
                -0.5,
                0.5,
            )
            coefficients[index] = max(
                coefficients[index] - step, 0.0 if index else -np.inf
            )
    return tuple(coefficients.round(6).tolist())
