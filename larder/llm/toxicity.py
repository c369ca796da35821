"""Score documents for toxicity by matching their clauses against a weighted grammar."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.corpus import pack_non_text_columns
from larder.llm.tasks import map_text_chunks
from larder.llm.toxicity_grammar import (
    CLAUSE_TERMINATORS,
    PUNCTUATION,
    SEED_WORDS,
    TARGET_WEIGHTS,
    Kind,
    clause_table,
)
from larder.llm.words import Words

TOXICITY_THRESHOLD = 0.7

_TOKEN_PATTERN = re.compile(
    rf"[^\W_]+(?:'[^\W_]+)*|[{re.escape(''.join(PUNCTUATION.values()))}]"
)
_SEED_WORD_KINDS = {
    word: kind for kind, words in SEED_WORDS.items() for word in words.split()
}
_SEED_WORD_KINDS |= {
    mark: kind for kind, marks in PUNCTUATION.items() for mark in marks
}
_CLAUSES_TYPE = pa.list_(pa.struct([("clause", pa.int64()), ("weight", pa.float64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """Insult ``words`` and ``stems`` that extend the seed lexicon, plus the coefficients used for scoring.

    ``coefficients`` define a logistic model over :func:`toxicity_features`. The defaults work without training.
    """

    words: dict[str, Kind] = field(default_factory=dict)
    stems: dict[str, Kind] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.5, 1.5, 1.5, 0.6)

    def clauses(self, text: str) -> Iterator[tuple[int, float]]:
        """Yield the index and weight of each matched clause. Clauses end at ``.!?;`` or a newline."""
        text = text.lower().replace("’", "'")
        if not self._may_attack(text):
            return
        table = clause_table()
        kinds = self._kinds
        state = 0
        clause_index = 0
        clause_weight = 0.0
        stems = tuple(self.stems)
        for token in _TOKEN_PATTERN.findall(text + "\n"):
            kind = kinds.get(token) or (
                self._kind_by_stem(token) if token.startswith(stems) else Kind.PLAIN
            )
            state, _, weight = table[state][kind]
            clause_weight += weight
            if kind in CLAUSE_TERMINATORS:
                if clause_weight:
                    yield clause_index, clause_weight
                clause_index = clause_index + 1
                clause_weight = 0.0

    def _may_attack(self, text: str) -> bool:
        """Check whether any word could add weight. Most texts have no such word and can skip parsing."""
        for end_index, (length, is_whole_word) in self._attack_words.iter(text):
            prev_char = text[end_index - length : end_index - length + 1]
            next_char = text[end_index + 1 : end_index + 2]
            if not prev_char.isalnum() and not (is_whole_word and next_char.isalnum()):
                return True
        return False

    def _kind_by_stem(self, word: str) -> Kind:
        prefixes = (word[:length] for length in range(len(word) - 1, 0, -1))
        return next(
            (self.stems[stem] for stem in prefixes if stem in self.stems), Kind.PLAIN
        )

    @cached_property
    def _kinds(self) -> dict[str, Kind]:
        """Map words to kinds. Learned words can reclassify seed insults but cannot override other seed words."""
        fixed_kinds = {
            word: kind
            for word, kind in _SEED_WORD_KINDS.items()
            if kind not in (Kind.INSULT, Kind.RUDE)
        }
        return _SEED_WORD_KINDS | self.words | fixed_kinds

    @cached_property
    def _attack_words(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for word in [
            *(word for word, kind in self._kinds.items() if kind in TARGET_WEIGHTS),
            *self.stems,
        ]:
            automaton.add_word(word, (len(word), word not in self.stems))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``clauses`` and a ``score`` from 0 to 1 for each input row.

    The score depends only on the row's full text, so duplicate rows get the same score. Null or empty texts
    have no clauses and get the minimum score. No shuffle is required.
    """
    return _add_scores(
        docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long")),
        model,
        keep_text=False,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    packed = docs.select(F.col("text").cast("string"), pack_non_text_columns(docs))
    non_toxic = _add_scores(packed, model, keep_text=True).where(
        F.col("score") < threshold
    )
    return non_toxic.select(
        *(
            name if name == "text" else F.col("other")[name].alias(name)
            for name in docs.columns
        )
    )


def toxicity_features() -> list[Column]:
    """Return the model features: intercept, log total clause weight, max clause weight, log weight per 100 words."""
    weights = F.col("clauses")["weight"]
    total_weight = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    density = 100 * total_weight / F.greatest("n_words", F.lit(1))
    return [
        F.lit(1.0),
        F.log1p(total_weight),
        F.coalesce(F.array_max(weights), F.lit(0.0)),
        F.log1p(density),
    ]


def _add_scores(df: DataFrame, model: ToxicityModel, keep_text: bool) -> DataFrame:
    passthrough_schema = (df if keep_text else df.drop("text")).schema
    added_schema = StructType.fromDDL(
        "n_words long, clauses array<struct<clause: long, weight: double>>"
    )
    parsed = map_text_chunks(
        df,
        partial(_parse_batch, model, passthrough_schema.names),
        StructType([*passthrough_schema, *added_schema]),
    )
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, toxicity_features())
    )
    return parsed.withColumn("score", 1 / (1 + F.exp(-logit)))


def _parse_batch(
    model: ToxicityModel, carried: list[str], chunk: pa.RecordBatch
) -> pa.RecordBatch:
    texts = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    clauses = pa.array(
        [list(model.clauses(text.decode(errors="replace"))) for text in texts],
        _CLAUSES_TYPE,
    )
    word_counts = pa.array(Words.of(chunk["text"]).counts)
    return (
        chunk.select(carried)
        .append_column("n_words", word_counts)
        .append_column("clauses", clauses)
    )
