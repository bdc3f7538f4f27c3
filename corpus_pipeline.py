"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of name. Null or empty text
passes through every stage and produces no tokens, text is never truncated, and an empty input
produces an empty result.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from crosscurrent.llm.bpe import BpeTokenizer, round_trip
from crosscurrent.llm.decontamination import drop_contaminated
from crosscurrent.llm.near_dedup import drop_near_duplicates
from crosscurrent.llm.queries import read_table
from crosscurrent.llm.secret_examples import generate_synthetic_findings
from crosscurrent.llm.secret_scan import REDACTED, redact_secrets, train_forest
from crosscurrent.llm.toxicity import drop_toxic, severity_grades, train_severity
from crosscurrent.session import build_session, materialize, staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a model trained on the labelled documents."""
    labelled_docs = read_table(spark, sf_dir, "documents")
    grades = severity_grades(
        labelled_docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return drop_toxic(docs, train_severity(labelled_docs, grades))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Exact duplicate rows are reduced to one. Rows with a null id are excluded from clustering.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text copies a benchmark item, including rows with a null id."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted text. No rows are dropped."""
    redacted = redact_secrets(
        docs, train_forest(generate_synthetic_findings(spark)), path="source"
    )
    redacted_length = when(col("text").contains(REDACTED), length("text"))
    return redacted.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed token ids and decoded text for each row."""
    return round_trip(docs, BpeTokenizer.from_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, staging intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as staging_stack:
        for _, stage in filter_stages:
            # Delete each stage's staged input as soon as its output is written.
            with staging_stack.pop_all():
                docs = staging_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline as a job, and save its tokens as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
