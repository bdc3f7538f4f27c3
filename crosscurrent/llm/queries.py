"""Named corpus queries. Each takes a SparkSession and a table folder, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, length, sha2, size

from crosscurrent.llm.bpe import BpeTokenizer, round_trip
from crosscurrent.llm.decontamination import find_leaks
from crosscurrent.llm.embedding_dedup import find_near_duplicate_vectors
from crosscurrent.llm.licenses import format_labels, scan_licenses
from crosscurrent.llm.minhash import MinHash
from crosscurrent.llm.near_dedup import find_near_duplicates
from crosscurrent.llm.secret_examples import generate_synthetic_findings
from crosscurrent.llm.secret_scan import scan_secrets, train_forest
from crosscurrent.llm.substring_dedup import remove_duplicate_substrings
from crosscurrent.llm.token_counts import length_histogram
from crosscurrent.llm.toxicity import grade_documents, severity_grades, train_severity
from crosscurrent.llm.warc import read_warc, resolve_revisits, write_warc
from crosscurrent.session import materialize, scratch_folder
from crosscurrent.sources.tables import repartition_if_needed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``, repartitioning if needed to use all cores."""
    path = f"{folder}/{name}.parquet"
    return repartition_if_needed(spark.read.parquet(path), path)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and token ID and text digests."""
    tokenizer = BpeTokenizer.from_file(tokenizer_file)
    return round_trip(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning record and payload metadata."""
    archive_path = f"{scratch_folder(spark, 'warc')}/archives"
    write_warc(read_table(spark, folder, "pages"), archive_path)
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    index = read_warc(spark, archive_path).withColumns(payload_cols)
    index = materialize(index.drop("payload", "declared_digest", "url", "archive"))
    resolved = resolve_revisits(index, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count and cluster (same label, cosine similarity >= 0.93)."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def redacted_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detected credentials and redacted text for each document."""
    forest = train_forest(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, folder, "documents"), forest, path="source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate spans and deduplicated text for each document."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents"))


def token_lengths(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the document count, quantile and truncated corpus size for each length in tokens."""
    tokenizer = BpeTokenizer.from_file(tokenizer_file)
    return length_histogram(read_table(spark, folder, "documents"), tokenizer)


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the labelled documents and predict every document's expected severity."""
    docs = read_table(spark, folder, "documents")
    grades = severity_grades(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return grade_documents(docs, train_severity(docs, grades))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base phrase positions and the labels of all its license matches."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base_matches = F.filter("matches", lambda match: match["kind"] == "phrase")
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, verbatim or edited."""
    benchmark_items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_leaks(read_table(spark, folder, "documents"), benchmark_items)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(percent=85)
    )
