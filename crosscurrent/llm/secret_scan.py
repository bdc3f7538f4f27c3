"""Detect and redact credentials, using a random forest to filter a broad regex's false positives.

Scanning uses only built-in Spark SQL functions, with no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    arrays_zip,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crosscurrent.functions.frames import require_columns
from crosscurrent.llm.frames import sanitized_text
from crosscurrent.llm.secret_features import CANDIDATE_PATTERN, features
from crosscurrent.session import checkpointed, scratch_folder

REDACTED = "[REDACTED]"

_FINDING_COLUMNS = ("value", "before", "after", "path")
_PREFIX_SUM_BLOCK_SIZE = 64


class Forest(NamedTuple):
    """A random forest whose trees are SQL expressions mapping features ``f`` to P(secret)."""

    trees: tuple[str, ...]

    def probabilities(self, col_name: str) -> Column:
        """Average the tree predictions for each feature struct in the array column ``col_name``."""
        return expr(
            f"transform({col_name}, f -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, feature_names: list[str]
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
    condition = f"f.{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    left_sql, right_sql = (
        _tree_to_sql(nodes, child, feature_names)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if({condition}, {left_sql}, {right_sql})"


def train_forest(
    findings: DataFrame,
    num_trees: int = 24,
    max_depth: int = 8,
    max_rows: int = 50_000,
    seed: int = 1,
) -> Forest:
    """Fit a forest to reviewed findings: ``value``, ``before``, ``after``, ``path``, ``is_secret``.

    Training uses at most ``max_rows`` rows, sampled and ordered by hash so that the model does not
    depend on partitioning. Unlabelled findings are ignored, and other nulls are treated as empty
    strings. If no findings are labelled, the model gives every candidate a probability of 1.
    """
    require_columns(findings, [*_FINDING_COLUMNS, "is_secret"])
    labelled = findings.select(
        *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    sort_keys = [xxhash64(*labelled.columns), *labelled.columns]
    sample = checkpointed(
        labelled.dropna(subset="label").orderBy(*sort_keys).limit(max_rows)
    )
    if sample.isEmpty():
        return Forest(("1D",))
    feature_cols = features(*map(col, _FINDING_COLUMNS))
    feature_names = list(feature_cols)
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    training_df = assembler.transform(sample.withColumns(feature_cols))
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )

    spark = findings.sparkSession
    model_path = f"{scratch_folder(spark, 'forest')}/model"
    classifier.fit(checkpointed(training_df.select("features", "label"))).save(
        model_path
    )
    nodes_by_tree = [{} for _ in range(num_trees)]
    for row in spark.read.parquet(f"{model_path}/data").collect():
        nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
    return Forest(tuple(_tree_to_sql(tree, 0, feature_names) for tree in nodes_by_tree))


def _feature_struct(*finding_cols: Column) -> Column:
    return struct(
        *(feature.alias(name) for name, feature in features(*finding_cols).items())
    )


def score_findings(findings: DataFrame, forest: Forest) -> DataFrame:
    """Score findings from any scanner, adding the ``probability`` that each is a secret."""
    feature_array = array(_feature_struct(*map(col, _FINDING_COLUMNS))).alias(
        "measured"
    )
    features_df = findings.drop("probability").select(
        struct("*").alias("row"), feature_array
    )
    return features_df.select(
        "row.*", forest.probabilities("measured")[0].alias("probability")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a loop."""
    return transform(array(value), func)[0]


def _prefix_sums(sizes: Column) -> Column:
    """Compute inclusive prefix sums, working in blocks to limit the cost on very long arrays."""

    def sum_slice(start: Column, count: Column) -> Column:
        return aggregate(
            F.slice(sizes, start, count), lit(0), lambda acc, size: acc + size
        )

    def block_prefix_sums(start: Column) -> Column:
        block = F.slice(sizes, start, _PREFIX_SUM_BLOCK_SIZE)
        return _bind_once(
            sum_slice(lit(1), start - 1),
            lambda offset: transform(
                block, lambda _, i: offset + sum_slice(start, i + 1)
            ),
        )

    return flatten(
        transform(
            sequence(lit(1), F.size(sizes) + 1, lit(_PREFIX_SUM_BLOCK_SIZE)),
            block_prefix_sums,
        )
    )


def _score_candidates(docs: DataFrame, forest: Forest, path: str | None) -> DataFrame:
    """Extract and score the candidate secrets in each document.

    The result holds the original ``row``, the candidate ``values``, their probabilities
    (``chances``) and the text segments around them (``gaps``).
    """
    require_columns(docs, ["text", path] if path else ["text"])
    prepared_docs = docs.select(
        struct("*").alias("row"),
        sanitized_text().alias("whole"),
        (col(path) if path else lit(None)).cast("string").alias("path"),
    )
    values = col("values")
    gaps = col("gaps")
    blank = array(lit(""))
    split_text = when(F.size(values) > 0, split("whole", CANDIDATE_PATTERN)).otherwise(
        blank
    )
    contexts = arrays_zip(
        concat(blank, values).alias("previous"),
        gaps.alias("gap"),
        values.alias("value"),
        F.slice(gaps, 2, F.size(values)).alias("after"),
    )
    feature_array = transform(
        F.slice(contexts, 1, F.size(values)),
        lambda c: _feature_struct(
            c.value, concat(c.previous, c.gap), c.after, col("path")
        ),
    )
    return (
        prepared_docs.withColumn(
            "values", regexp_extract_all("whole", lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn("gaps", split_text)
        .withColumn("measured", feature_array)
        .withColumn("chances", forest.probabilities("measured"))
    )


def _redacted_text(cutoff: float) -> Column:
    redacted_values = zip_with(
        "values", "chances", lambda v, p: when(p > cutoff, REDACTED).otherwise(v)
    )
    redacted_text = array_join(
        zip_with("gaps", redacted_values, lambda gap, v: concat_ws("", gap, v)), ""
    )
    return when(array_max("chances") > cutoff, redacted_text).otherwise(col("row.text"))


def _secret_spans(cutoff: float) -> Column:
    """Return each secret's span and probability, computing offsets only for rows with secrets."""
    lengths = transform("values", F.length)
    leading_gaps = F.slice("gaps", 1, F.size("values"))
    strides = zip_with(
        leading_gaps, lengths, lambda gap, length: F.length(gap) + length
    )
    starts = zip_with(
        _bind_once(strides, _prefix_sums), lengths, lambda end, length: end - length
    )
    candidates = arrays_zip(
        starts.alias("start"),
        lengths.alias("length"),
        col("chances").alias("probability"),
    )
    secrets = F.filter(candidates, lambda candidate: candidate["probability"] > cutoff)
    return when(array_max("chances") > cutoff, secrets).otherwise(array())


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``n_secrets``, ``n_candidates``, ``secrets`` and redacted ``text``.

    A secret is a candidate whose ``probability`` exceeds ``cutoff``. Each has a zero-based
    ``start`` and a ``length``, both in characters. ``path`` names the column that holds each
    document's source path.

    Text is never truncated. Null text and text without secrets are returned unchanged. Rows are
    processed independently, so duplicates and rows with null IDs or paths are preserved. Other
    columns are dropped, and empty input produces an empty result.
    """
    scanned = _score_candidates(docs, forest, path).withColumn(
        "secrets", _secret_spans(cutoff)
    )
    return scanned.select(
        "row.doc_id",
        F.size("secrets").cast("bigint").alias("n_secrets"),
        F.size("values").cast("bigint").alias("n_candidates"),
        "secrets",
        _redacted_text(cutoff).alias("text"),
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, cutoff: float = 0.5
) -> DataFrame:
    """Redact ``text`` as ``scan_secrets`` does, preserving all rows and columns."""
    redacted_row = col("row").withField("text", _redacted_text(cutoff))
    return (
        _score_candidates(docs, forest, path)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
