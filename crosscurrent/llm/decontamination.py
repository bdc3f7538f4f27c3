"""Detects exact and edited copies of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from crosscurrent.llm.alignment import (
    AlignmentScoring,
    score_upper_bounds,
    smith_waterman,
)
from crosscurrent.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from crosscurrent.llm.frames import (
    Columns,
    Materializer,
    map_batches,
    map_texts,
    work_tables,
)
from crosscurrent.llm.joins import broadcast_or_salted_join, with_join_hint
from crosscurrent.llm.words import split_normalized_words, ngrams
from crosscurrent.session import materialize

_MAX_BLOOM_BLOCKS = 2**21
_PAIRS_PER_BATCH = 256


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and candidate search settings.

    An alignment must reach ``min_share`` of the item's maximum score, and at least the score of
    ``least_words`` matching words (or of the whole item, if shorter). The threshold is capped at
    the score of ``enough_words`` matching words.

    Items are split into overlapping chunks of ``piece_words`` words. Each chunk is aligned around
    every n-gram of ``seed_words`` words that it shares with a document, regardless of frequency.
    """

    min_share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    piece_words: int = 80
    seed_words: int = 3
    scoring: AlignmentScoring = AlignmentScoring()

    def needed_points(self, words: Column) -> Column:
        """Return the minimum alignment score to match a chunk with the given word count."""
        required_words = greatest(
            words * self.min_share, least(words, lit(self.least_words))
        )
        return least(required_words, lit(self.enough_words)) * self.scoring.match


def _bloom_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and a mask of up to four bits. ``size`` must be a power of two."""
    masks = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes & size - 1).view(np.int64), masks


def _build_bloom_filter(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB from a single-column DataFrame of hashes.

    The filter drops nearly all corpus n-grams before the shuffle; downstream joins remain exact.
    """
    num_blocks = min(4 << hashes_df.count().bit_length(), _MAX_BLOOM_BLOCKS)

    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            block_indices, masks = _bloom_bits(
                batch[0].to_numpy().view(np.uint64), num_blocks
            )
            yield {"cell": block_indices, "bits": masks.view(np.int64)}

    masks_df = map_batches(hashes_df, compute_masks, "cell bigint, bits bigint")
    block_indices, masks = (
        masks_df.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    )
    bloom_filter = np.zeros(num_blocks, np.uint64)
    bloom_filter[block_indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    block_indices, masks = _bloom_bits(hashes, len(bloom_filter))
    return np.flatnonzero(bloom_filter.take(block_indices) & masks == masks)


def _pack_word_codes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pack_binary(
        hashes[concat_ranges(starts, lengths)].astype(np.uint32),
        lengths_to_offsets(lengths),
    )


def _chunk_items(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Split items into overlapping chunks, each with its word codes and n-gram hashes (``grams``)."""
    ngram_size = config.seed_words
    stride = config.piece_words // 2

    def chunk_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        max_starts = np.maximum(word_counts - config.piece_words, 0)
        num_chunks = (1 + (max_starts + stride - 1) // stride) * (
            word_counts >= ngram_size
        )
        rows = np.repeat(np.arange(len(texts)), num_chunks)
        starts = words.offsets[rows] + np.minimum(
            concat_ranges(0 * num_chunks, num_chunks) * stride, max_starts[rows]
        )
        lengths = (word_counts - max_starts)[rows]
        ngram_hashes, offsets = ngrams(
            hashes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
            ngram_size,
        )
        return {
            "item_id": ids.take(rows),
            "item_words": _pack_word_codes(hashes, starts, lengths),
            "grams": to_list_array(ngram_hashes.view(np.int64), offsets),
        }

    schema = "item_id bigint, item_words binary, grams array<bigint>"
    chunks = map_texts(
        items.select(col("item_id").alias("doc_id"), "text"), chunk_batch, schema
    )
    return chunks.withColumn("piece", monotonically_increasing_id())


def _select_seeds(
    docs: DataFrame, chunks: DataFrame, config: MatchConfig, materializer: Materializer
) -> DataFrame:
    """Return each chunk's n-grams that appear in the corpus, with their corpus ``occurrences``.

    Seeds are never filtered by frequency, because a widely leaked item makes its own n-grams
    frequent. The counts determine which join keys to salt.
    """
    chunk_ngrams = chunks.select(
        "piece", explode(array_distinct("grams")).alias("gram")
    )
    bloom_filter = _build_bloom_filter(chunk_ngrams.select("gram"))

    def count_ngrams(_: pa.Array, texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        hashes = ngrams(words.hashes(), words.offsets, config.seed_words)[0]
        unique_hashes, counts = np.unique(
            hashes[_probe_bloom_filter(hashes, bloom_filter)], return_counts=True
        )
        return {"gram": unique_hashes.view(np.int64), "count": counts}

    ngram_counts = map_texts(docs, count_ngrams, "gram bigint, count bigint")
    ngram_counts = materializer(
        ngram_counts.groupBy("gram").agg(F.sum("count").alias("occurrences"))
    )
    return materializer(
        broadcast_or_salted_join(chunk_ngrams, ngram_counts, "gram", spread_by="piece")
    )


def _extract_seeded_passages(
    docs: DataFrame, bloom_filter: np.ndarray, config: MatchConfig
) -> DataFrame:
    """Extract the passage around each cluster of candidate seeds, with their hashes as ``grams``."""
    ngram_size = config.seed_words
    context_size = config.piece_words

    def extract_passages(ids: pa.Array, texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        ngram_hashes, offsets = ngrams(hashes, words.offsets, ngram_size)
        hits = _probe_bloom_filter(ngram_hashes, bloom_filter)
        rows = np.searchsorted(offsets, hits, side="right") - 1
        positions = hits - offsets[rows]
        cluster_starts = np.flatnonzero(
            np.diff(rows << 32 | positions // context_size, prepend=-1)
        )
        cluster_offsets = np.append(cluster_starts, len(hits))
        rows = rows[cluster_starts]
        starts = np.maximum(positions[cluster_starts] - context_size, 0)
        ends = np.minimum(
            positions[cluster_offsets[1:] - 1] + ngram_size + context_size,
            np.diff(words.offsets)[rows],
        )
        return {
            "doc_id": ids.take(rows),
            "first_word": starts,
            "words": _pack_word_codes(
                hashes, words.offsets[rows] + starts, ends - starts
            ),
            "grams": to_list_array(ngram_hashes[hits].view(np.int64), cluster_offsets),
        }

    schema = "doc_id bigint, first_word bigint, words binary, grams array<bigint>"
    return map_texts(docs, extract_passages, schema)


def _filter_by_score_bound(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep pairs whose score upper bound reaches the match threshold. No true match is dropped."""
    columns = ["doc_id", "first_word", "words", "item_id", "item_words"]

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _PAIRS_PER_BATCH):
                sub_batch = batch.slice(offset, _PAIRS_PER_BATCH)
                chunks = unpack_binary(sub_batch["item_words"], np.uint32)
                passages = unpack_binary(sub_batch["words"], np.uint32)
                upper_bounds = score_upper_bounds(chunks, passages, config.scoring)
                sub_batch = sub_batch.filter(
                    upper_bounds >= sub_batch["needed"].to_numpy()
                )
                yield {name: sub_batch[name] for name in columns}

    threshold = config.needed_points(length("item_words") / 4).alias("needed")
    schema = "doc_id bigint, first_word bigint, words binary, item_id bigint, item_words binary"
    return map_batches(pairs.select(*columns, threshold), filter_batches, schema)


def _find_candidate_pairs(
    docs: DataFrame, chunks: DataFrame, config: MatchConfig, materializer: Materializer
) -> DataFrame:
    """Return distinct (passage, chunk) pairs that share a seed and could reach the match threshold."""
    seeds = _select_seeds(docs, chunks, config, materializer)
    hit_count = col("occurrences")
    hits_per_chunk = seeds.groupBy("piece").agg(F.sum(hit_count).alias("occurrences"))
    chunks = materializer(chunks.drop("grams").join(hits_per_chunk, "piece"))
    passages = _extract_seeded_passages(
        docs, _build_bloom_filter(seeds.select("gram")), config
    )
    passages = passages.withColumn("gram", explode(array_distinct("grams"))).drop(
        "grams"
    )
    seed_hits = broadcast_or_salted_join(
        passages, seeds, "gram", spread_by="doc_id", size=hit_count
    )
    seed_hits = seed_hits.select("doc_id", "first_word", "words", "piece")
    chunk_bytes = 64 + 4 * config.piece_words
    pairs = broadcast_or_salted_join(
        seed_hits,
        chunks,
        "piece",
        spread_by="doc_id",
        size=hit_count,
        row_bytes=chunk_bytes,
    )
    return _filter_by_score_bound(pairs, config).distinct()


def _aligned(candidates: DataFrame, scoring: AlignmentScoring) -> DataFrame:
    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _PAIRS_PER_BATCH):
                sub_batch = batch.slice(offset, _PAIRS_PER_BATCH)
                chunks = unpack_binary(sub_batch["item_words"], np.uint32)
                passages = unpack_binary(sub_batch["words"], np.uint32)
                raw_scores, starts, ends = smith_waterman(chunks, passages, scoring)
                yield {
                    "doc_id": sub_batch["doc_id"],
                    "item_id": sub_batch["item_id"],
                    "points": raw_scores,
                    "piece_words": np.diff(chunks[1]),
                    "start_word": sub_batch["first_word"].to_numpy() + starts,
                    "end_word": sub_batch["first_word"].to_numpy() + ends,
                }

    schema = """doc_id bigint, item_id bigint, points int, piece_words int,
        start_word bigint, end_word bigint"""
    return map_batches(candidates, align_batches, schema)


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) whose document contains a copy of the item's ``text``.

    Each row describes the best alignment: its raw score (``points``), its fraction of the maximum
    possible score (``score``), and its half-open word range (``start_word``, ``end_word``). Ties go
    to the earliest alignment. Matching ignores case and punctuation. Documents and items of any
    length are searched in full, and neither input needs to fit in memory.

    Null texts and items shorter than a seed never match. Rows with the same id, or a null id, are
    grouped together. Other columns are ignored, and the result is empty if either input is empty.
    """
    with work_tables() as materializer:
        candidates = _find_candidate_pairs(
            docs, materializer(_chunk_items(items, config)), config, materializer
        )
        raw_score = col("points")
        word_count = col("piece_words")
        score = (raw_score / (word_count * config.scoring.match)).alias("score")
        match_details = struct(score, "points", "start_word", "end_word")
        ranking_key = struct(raw_score, score, -col("start_word"), -col("end_word"))
        alignments = _aligned(candidates, config.scoring)
        matches = alignments.filter(raw_score >= config.needed_points(word_count))
        best_matches = matches.groupBy("doc_id", "item_id").agg(
            max_by(match_details, ranking_key).alias("best")
        )
        return materialize(best_matches.select("doc_id", "item_id", "best.*"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns.

    Each row is checked on its own text, even if its id is duplicated or null.
    """
    # Include the id in the key so that duplicate texts do not all shuffle to the same task.
    row_key = xxhash64(docs["doc_id"], docs["text"])
    keyed_docs = docs.select(row_key.alias("doc_id"), "text")
    contaminated_keys = find_leaks(keyed_docs, items, config).select("doc_id")
    return docs.join(
        with_join_hint(contaminated_keys),
        row_key == contaminated_keys["doc_id"],
        "left_anti",
    )
