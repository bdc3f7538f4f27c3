"""Exact histogram of document token counts, with suffix sums for quantiles and truncation stats."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from crosscurrent.llm.bpe import BpeTokenizer, count_tokens
from crosscurrent.session import materialize

# Sums are partitioned into bands of lengths sharing this many leading bits (under 2,000 bands).
_BAND_BITS = 6


def suffix_sums(lengths: DataFrame) -> DataFrame:
    """Compute ``length_histogram`` from an existing ``n_tokens`` column, treating null as 0."""
    length = coalesce(col("n_tokens").cast("bigint"), lit(0)).alias("n_tokens")
    bins = materialize(lengths.groupBy(length).agg(count("*").alias("n_docs")))
    low_bits = f"greatest(length(bin(n_tokens)) - {_BAND_BITS}, 0)"
    bins = bins.withColumn("band", expr(f"n_tokens >> {low_bits} << {low_bits}"))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(col("n_docs") * col("n_tokens"))

    band_offsets, total_docs, total_tokens = [], 0, 0
    for band, *sums in sorted(
        bins.groupBy("band").agg(doc_sum, token_sum).collect(), reverse=True
    ):
        band_offsets.append((band, total_docs, total_tokens))
        total_docs = total_docs + sums[0]
        total_tokens = total_tokens + sums[1]
    schema = "band bigint, docs_above bigint, tokens_above bigint"
    bins = bins.join(
        broadcast(bins.sparkSession.createDataFrame(band_offsets, schema)), "band"
    )

    suffix_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    cumulative_df = bins.select(
        "n_tokens",
        "n_docs",
        (doc_sum.over(suffix_window) + col("docs_above")).alias("docs_at_least"),
        (token_sum.over(suffix_window) + col("tokens_above")).alias("tokens_at_least"),
        lit(total_docs).cast("bigint").alias("total_docs"),
        lit(total_tokens).cast("bigint").alias("total_tokens"),
    )
    return cumulative_df.selectExpr(
        "*",
        "try_divide(total_docs - docs_at_least + n_docs, total_docs) AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_histogram(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are sums over documents of at least this length, while
    ``total_docs`` and ``total_tokens`` cover the whole corpus. ``quantile`` is the fraction of
    documents of at most this length, and ``truncated_tokens`` is the corpus size with this length
    as the context limit.

    All rows are counted, including duplicates and rows with null IDs. Null or empty text has length
    0, and text is never truncated. Other columns are ignored, and empty input produces no bins.
    """
    return suffix_sums(count_tokens(docs, tokenizer))


def _aggregate_to_rows(
    histogram: DataFrame, agg_structs: Sequence[Column]
) -> DataFrame:
    return histogram.agg(array(*agg_structs).alias("answers")).select(inline("answers"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the ``n_tokens`` quantile per probability (``share``), or null for an empty corpus."""
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")

    def build_quantile_struct(probability: float) -> Column:
        meets_quantile = docs_at_most >= col("total_docs") * lit(
            Decimal(str(probability))
        )
        length = F.min(when(meets_quantile, col("n_tokens")))
        return struct(lit(float(probability)).alias("share"), length.alias("n_tokens"))

    return _aggregate_to_rows(
        histogram, [build_quantile_struct(p) for p in probabilities]
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""

    def suffix_sum_above(col_name: str, length: int) -> Column:
        return coalesce(F.max(when(col("n_tokens") > length, col(col_name))), lit(0))

    def build_totals_struct(limit: int) -> Column:
        docs_truncated = suffix_sum_above("docs_at_least", limit)
        tokens_lost = (
            suffix_sum_above("tokens_at_least", limit) - docs_truncated * limit
        )
        return struct(
            lit(limit).cast("bigint").alias("context_limit"),
            docs_truncated.alias("docs_cut"),
            (suffix_sum_above("tokens_at_least", 0) - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return _aggregate_to_rows(
        histogram, [build_totals_struct(limit) for limit in limits]
    )
