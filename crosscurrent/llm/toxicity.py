"""Grades document toxicity with ordinal regression on hashed word features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, exp, lit, when, xxhash64

from crosscurrent.functions.frames import union_all
from crosscurrent.llm.arrays import (
    hash_ranges,
    mix64,
    segment_ids,
    pack_binary,
    batch_slices,
    unpack_binary,
)
from crosscurrent.llm.frames import (
    Columns,
    select_id_and_text,
    map_texts,
    text_slices,
    sanitized_text,
    work_tables,
)
from crosscurrent.llm.joins import with_join_hint
from crosscurrent.llm.memory import returning_memory
from crosscurrent.llm.ordinal import DesignMatrix, SparseRows, fit_ordinal
from crosscurrent.llm.words import split_normalized_words
from crosscurrent.session import materialize

# Common English insults, used only to grade documents that are already labelled toxic.
INSULTS = """asshole bastard bitch clown cretin disgusting dumb fool garbage idiot imbecile jerk
    loser moron pathetic scum stupid trash ugly worthless""".split()

_FEATURE_BITS = 20
_STEM_BYTES = range(3, 7)
_FEATURES_PER_BLOCK = 2**17
_FOLDS = 3
_MIN_DOCUMENTS = 2
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``rows_per_grade`` documents per grade are sampled by hash.

    To bound long documents, each grade is also capped at ``features_per_grade`` non-zero features.
    """

    rows_per_grade: int = 4000
    features_per_grade: int = 3_000_000
    penalty: float = 0.02
    iterations: int = 50


class SeverityModel(NamedTuple):
    """Ordinal model with a weight per hashed feature and a threshold between adjacent grades."""

    weights: np.ndarray
    thresholds: Sequence[float]
    grades: Sequence[int]

    def score(self, text: Column) -> Column:
        """Return the weighted sum of a text's features, to be compared with the thresholds."""
        weights = self.weights

        def severity_score(texts: pa.Array) -> pa.Array:
            scores = [
                extract_text_features(texts[chunk]).dot(weights)
                for chunk in text_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Mark the UDF as non-deterministic so the optimizer does not duplicate its evaluation.
        return arrow_udf(severity_score, "double").asNondeterministic()(text)

    def chances(self, score: Column) -> list[Column]:
        """Return the cumulative probability P(grade >= g) for each grade g."""
        return [
            lit(1.0),
            *(1 / (1 + exp(threshold - score)) for threshold in self.thresholds),
        ]

    def toxic_probability(self, score: Column) -> Column:
        """Return the probability of a grade above 0."""
        toxic_probs = (
            prob for prob, grade in zip(self.chances(score), self.grades) if grade > 0
        )
        return next(toxic_probs, lit(0.0))


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return each text's L2-normalized, sublinear term frequencies of hashed words and stems."""
    words = split_normalized_words(texts)
    text_indices = segment_ids(words.offsets)
    lengths = words.ends - words.starts
    keys = [text_indices << _FEATURE_BITS | _hash_to_feature_index(words.hashes())]
    for size in _STEM_BYTES:
        starts = words.starts[lengths >= size]
        stem_hashes = mix64(hash_ranges(words.data, starts, starts + size))
        keys.append(
            text_indices[lengths >= size] << _FEATURE_BITS
            | _hash_to_feature_index(stem_hashes)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices = keys >> _FEATURE_BITS
    values = 1 + np.log(counts)
    return SparseRows(
        (keys & 2**_FEATURE_BITS - 1).astype(np.int32),
        (values / np.sqrt(np.bincount(row_indices, values**2))[row_indices]).astype(
            np.float32
        ),
        np.searchsorted(row_indices, np.arange(len(texts) + 1)),
    )


def severity_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Map 0/1 ``toxic`` labels to ``doc_id`` and ``grade``: 0 clean, 1 toxic, 2 explicit insult."""
    toxic_ids = materialize(labels.filter("toxic > 0").select("doc_id"))
    has_insult = col("text").rlike(rf"(?i)(?<![a-z])(?:{'|'.join(INSULTS)})s?(?![a-z])")
    graded = select_id_and_text(docs).join(
        with_join_hint(toxic_ids), "doc_id", "left_semi"
    )
    graded = graded.select("doc_id", when(has_insult, 2).otherwise(1).alias("grade"))
    return graded.union(labels.filter("toxic = 0").select("doc_id", lit(0)))


def _featurise(ids: pa.Array, texts: pa.Array) -> Columns:
    columns, values, offsets = extract_text_features(texts)
    return {
        "doc_id": ids,
        "size": np.diff(offsets),
        "columns": pack_binary(columns, offsets),
        "values": pack_binary(values, offsets),
    }


def _limit_grade_sample(
    features: DataFrame, training: TrainingConfig
) -> pa.Table | None:
    """Collect one grade's rows in ``lot`` (hash) order up to the sample caps, or None if empty."""
    sizes = (
        features.select("lot", "size")
        .orderBy("lot")
        .limit(training.rows_per_grade)
        .collect()
    )
    if not sizes:
        return None
    max_rows = np.searchsorted(
        np.cumsum([row.size for row in sizes]), training.features_per_grade
    )
    count = max(int(max_rows), 1)
    return (
        features.filter(col("lot") <= sizes[count - 1].lot)
        .orderBy("lot")
        .limit(count)
        .toArrow()
    )


@returning_memory
def _sample_by_grade(
    docs: DataFrame, grades: DataFrame, training: TrainingConfig
) -> list[pa.Table]:
    """Return a bounded, stratified sample as one feature table per non-empty grade."""
    with work_tables() as stage:
        labels = grades.select("doc_id", col("grade").cast("int")).dropna()
        labels = stage(labels.groupBy("doc_id").agg(F.max("grade").alias("grade")))
        grade_values = sorted(labels.agg(collect_set("grade")).first()[0])
        if not grade_values:
            return []
        by_grade = (labels.filter(col("grade") == grade) for grade in grade_values)
        sampled = (
            ids.orderBy(xxhash64("doc_id")).limit(training.rows_per_grade)
            for ids in by_grade
        )
        sampled = with_join_hint(stage(union_all(*sampled)))

        texts = select_id_and_text(docs).join(sampled, "doc_id", "left_semi").distinct()
        features = map_texts(
            texts, _featurise, "doc_id bigint, size int, columns binary, values binary"
        )
        features = stage(
            features.join(sampled, "doc_id").withColumn(
                "lot", xxhash64(*features.columns)
            )
        )
        tables = (
            _limit_grade_sample(features.filter(col("grade") == grade), training)
            for grade in grade_values
        )
        return [table for table in tables if table is not None]


def _split_into_blocks(tables: Sequence[pa.Table]) -> list[SparseRows]:
    """Split the rows of all tables into blocks that fit the CPU cache, preserving order."""
    blocks = []
    for batch in pa.concat_tables(tables).to_batches():
        for chunk in batch_slices(batch["size"].to_numpy(), _FEATURES_PER_BLOCK):
            columns, offsets = unpack_binary(batch["columns"][chunk], np.int32)
            values, _ = unpack_binary(batch["values"][chunk], np.float32)
            blocks.append(SparseRows(columns, values, offsets))
    return blocks


@returning_memory
def _fit_weights(
    tables: Sequence[pa.Table], training: TrainingConfig, part: float = 1.0
) -> np.ndarray:
    """Fit feature weights on one table per grade, using balanced class weights.

    Each feature is first scaled by its absolute log-count ratio between the lowest grade and the
    rest (Wang and Manning, 2012), so that many weak signals add up before the model overfits rare
    words. When fitting on a fraction ``part`` of the sample, the prior and penalty shrink
    proportionally to keep scores on the same scale.
    """
    tables = [table for table in tables if len(table)]
    if len(tables) < 2:
        return np.zeros(2**_FEATURE_BITS)
    sizes = np.array([len(table) for table in tables])
    doc_freqs = np.zeros((2, 2**_FEATURE_BITS), np.int32)
    for counts, class_tables in zip(doc_freqs, (tables[:1], tables[1:])):
        for block in _split_into_blocks(class_tables):
            np.add.at(counts, block.columns, np.int32(1))
    selected = np.flatnonzero(doc_freqs[0] + doc_freqs[1] >= _MIN_DOCUMENTS)
    class_fractions = np.array([[sizes[0]], [sizes[1:].sum()]]) / sizes.sum()
    scales = np.abs(
        np.subtract(
            *np.log(doc_freqs[:, selected] / class_fractions + _PRIOR_DOCUMENTS * part)
        )
    )

    design = DesignMatrix(
        _split_into_blocks(tables), 2**_FEATURE_BITS, selected, scales
    )
    levels = np.repeat(np.arange(len(sizes)), sizes)
    sample_weights = (sizes.mean() / sizes)[levels]
    return fit_ordinal(
        design, levels, sample_weights, training.penalty * part, training.iterations
    )[0]


def _out_of_fold_scores(
    tables: Sequence[pa.Table], training: TrainingConfig
) -> np.ndarray:
    """Score each row with weights fitted on the other folds. Folds are zero-copy slices."""
    scores = [np.zeros(len(table)) for table in tables]
    for fold in range(_FOLDS):
        holdouts = [
            slice(*(len(table) * n // _FOLDS for n in (fold, fold + 1)))
            for table in tables
        ]
        train_tables = [
            pa.concat_tables([table[: holdout.start], table[holdout.stop :]])
            for table, holdout in zip(tables, holdouts)
        ]
        weights = _fit_weights(train_tables, training, part=1 - 1 / _FOLDS)
        for grade_scores, table, holdout in zip(scores, tables, holdouts):
            grade_scores[holdout] = [
                score
                for block in _split_into_blocks([table[holdout]])
                for score in block.dot(weights)
            ]
    return np.concatenate(scores)


@returning_memory
def train_severity(
    docs: DataFrame, grades: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Train a model on documents labelled with a ``grade`` (a few ordered integers, 0 for clean).

    Spark draws and featurises a bounded sample, and the weights are fitted on all of it. Their
    scale and the thresholds are then calibrated on three-fold cross-validation scores, reweighted
    to the true grade distribution. The model does not depend on partitioning.

    Null ids and grades are ignored, and duplicate ids use their highest grade. With only one grade
    the model always predicts that grade, and with none it predicts 0.
    """
    with work_tables() as stage:
        grades = stage(grades.select("doc_id", "grade").dropna())
        tables = _sample_by_grade(docs, grades, training)
        label_counts = dict(grades.groupBy("grade").count().collect())
    grade_values = [table["grade"][0].as_py() for table in tables]
    if len(tables) < 2:
        return SeverityModel(
            np.zeros(2**_FEATURE_BITS, np.float32), [], grade_values or [0]
        )

    sizes = np.array([len(table) for table in tables])
    oof_scores = _out_of_fold_scores(tables, training)
    levels = np.repeat(np.arange(len(sizes)), sizes)
    sample_weights = (
        np.array([label_counts[grade] for grade in grade_values]) / sizes
    )[levels]
    score_feature = SparseRows(
        np.zeros(len(levels), int), oof_scores, np.arange(len(levels) + 1)
    )
    sample_weights /= sample_weights.mean()
    (slope,), thresholds = fit_ordinal(
        DesignMatrix.of(score_feature, 1),
        levels,
        sample_weights,
        training.penalty,
        training.iterations,
    )
    weights = _fit_weights(tables, training) * slope
    return SeverityModel(weights.astype(np.float32), thresholds.tolist(), grade_values)


def grade_documents(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and ``grade``.

    A row is toxic if its probability exceeds ``cutoff``, and its grade is the median of the
    predicted distribution. A null or empty text has no features, so its score is 0. Rows are scored
    independently, so duplicates and null ids are preserved. Long texts are scored on their overall
    word distribution, without truncation. Other columns are dropped, and empty input gives empty
    output.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    grade_steps = list(
        zip(model.chances(col("score")), np.diff(model.grades, prepend=0).tolist())
    )
    probability = model.toxic_probability(col("score"))
    return scored.select(
        "doc_id",
        (probability > cutoff).alias("toxic"),
        probability.alias("toxic_probability"),
        sum(prob * increment for prob, increment in grade_steps).alias(
            "expected_severity"
        ),
        sum(
            (prob > 0.5).cast("int") * increment for prob, increment in grade_steps
        ).alias("grade"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that ``grade_documents`` flags as toxic, preserving all columns."""
    return docs.filter(model.toxic_probability(model.score(sanitized_text())) <= cutoff)
