"""Deduplicate substrings by removing runs of duplicate content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from crosscurrent.llm.arrays import (
    hash_ranges,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    random_uint64,
    concat_ranges,
    unpack_binary,
)
from crosscurrent.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    text_slices,
)
from crosscurrent.session import materialize

_GEAR_TABLE = random_uint64(256, seed=0).astype(np.uint16)
_WINDOW = 16
_INSIDE_WORD, _WORD_START, _TEXT_START = (
    np.uint32(rank << _WINDOW) for rank in (1, 2, 3)
)


class Chunks(NamedTuple):
    """Chunks of ``data`` delimited by ``cuts``. ``offsets`` gives each text's range of chunks."""

    data: np.ndarray
    cuts: np.ndarray
    digests: np.ndarray
    offsets: np.ndarray

    def keys(self) -> np.ndarray:
        """Return deduplication keys that match for identical chunks within the same text."""
        return _scope_digests_to_text(self.digests, segment_ids(self.offsets))


def _scope_digests_to_text(digests: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return digests ^ mix64(text_indices.astype(np.uint64)).view(np.int64)


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling ``hash = (hash << 1) + gear[byte]``, reset to 0 for each text.

    A byte is shifted out after 16 steps, so four doubling passes give the hash at every position.
    """
    hashes = _GEAR_TABLE.take(data)
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    starts = offsets[:-1]
    prefix_lengths = np.minimum(np.diff(offsets), _WINDOW - 1) * (offsets[:-1] > 0)
    positions = concat_ranges(starts, prefix_lengths)
    prev_text_ends = np.repeat(starts - 1, prefix_lengths)
    hashes[positions] -= hashes[prev_text_ends] << (positions - prev_text_ends).astype(
        np.uint16
    )
    return hashes


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[step:], values[:-step])
        covered = covered + step
    return values


@dataclass(frozen=True)
class GearChunker:
    """Splits text at local maxima of the gear hash, within ``radius`` bytes on either side.

    Boundaries depend only on nearby bytes, so an insertion only affects the boundaries around it.
    Unlike bitmask-based chunking, this gives chunks of about twice the radius with few long ones
    (Bjørner et al., 2010). Word starts are preferred, and UTF-8 characters are never split. Text
    with no natural boundary, such as one repeated letter, is split about every ``longest`` bytes.
    """

    radius: int = 16
    longest: int = 256

    def chunks(self, texts: pa.Array) -> Chunks:
        """Split each text into chunks, preserving order."""
        data, offsets = unpack_binary(texts)
        is_char_start = (data & 0xC0) != 0x80
        ranks = np.where(np.roll(data, 1) <= ord(" "), _WORD_START, _INSIDE_WORD)
        ranks = (ranks | gear_hashes(data, offsets)) * is_char_start
        ranks = np.pad(ranks, (self.radius, self.radius + 1))
        ranks[offsets + self.radius] = _TEXT_START
        window_max = _sliding_max(ranks, self.radius)
        center_ranks = ranks[self.radius : -self.radius]
        size = len(data) + 1
        is_cut = (center_ranks > window_max[:size]) & (
            center_ranks >= window_max[-size:]
        ) | (center_ranks == _TEXT_START)
        cuts = np.flatnonzero(is_cut)

        forced_counts = (np.diff(cuts) - 1) // self.longest
        forced_cuts = (
            np.repeat(cuts[:-1], forced_counts)
            + concat_ranges(np.ones_like(forced_counts), forced_counts) * self.longest
        )
        while not is_char_start[forced_cuts].all():
            forced_cuts -= ~is_char_start[forced_cuts]
        cuts = np.insert(cuts, np.searchsorted(cuts, forced_cuts), forced_cuts)
        digests = hash_ranges(data, cuts[:-1], cuts[1:]).view(np.int64)
        return Chunks(data, cuts, digests, np.searchsorted(cuts, offsets))


def _deduplicate_batch_chunks(batch: pa.RecordBatch, chunker: GearChunker) -> Columns:
    """Chunk a sorted batch, setting ``outbid`` on chunks already seen under a smaller doc ID."""
    chunked_slices = [
        chunker.chunks(batch["text"][rows]) for rows in text_slices(batch["text"])
    ]
    digests = np.concatenate([chunks.digests for chunks in chunked_slices])
    chunk_counts = np.concatenate(
        [np.diff(chunks.offsets) for chunks in chunked_slices]
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), chunk_counts)
    _, first_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    is_duplicate = doc_ids > doc_ids[first_indices][inverse]
    rows = np.append(first_indices, np.flatnonzero(is_duplicate))
    return {
        "doc_id": doc_ids[rows],
        "digest": digests[rows],
        "outbid": is_duplicate[rows],
    }


def find_duplicate_chunks(
    docs: DataFrame, chunker: GearChunker = GearChunker()
) -> DataFrame:
    """For each ``doc_id``, collect in ``seen`` the chunk digests that also occur in a smaller ID.

    Documents with no such chunks are omitted. Each batch is deduplicated locally first to limit
    skew: however common a chunk is, only one occurrence per batch is ranked globally.
    """

    def deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (_deduplicate_batch_chunks(batch, chunker) for batch in batches)

    # Sort in a total order so that a retried task produces the same batches.
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .sortWithinPartitions("doc_id", "text")
    )
    occurrences = map_batches(
        texts, deduplicate_batches, "doc_id bigint, digest bigint, outbid boolean"
    )
    duplicate_salt = when(col("outbid"), col("doc_id"))
    digest_window = Window.partitionBy("digest", duplicate_salt).orderBy("doc_id")
    return (
        occurrences.withColumn("place", F.rank().over(digest_window))
        .filter("outbid OR place > 1")
        .groupBy("doc_id")
        .agg(collect_set("digest").alias("seen"))
    )


def _remove_duplicate_spans(
    batch: pa.RecordBatch, chunker: GearChunker, min_span_bytes: int
) -> Columns:
    """Remove long runs of chunks that occur earlier in the same text or are listed in ``seen``."""
    chunks = chunker.chunks(batch["text"])
    keys = chunks.keys()
    text_indices = segment_ids(chunks.offsets)
    lengths = np.diff(chunks.cuts)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    seen_text_indices = segment_ids(
        lengths_to_offsets(batch["seen"].value_lengths().fill_null(0).to_numpy())
    )
    is_duplicate |= np.isin(
        keys,
        _scope_digests_to_text(batch["seen"].flatten().to_numpy(), seen_text_indices),
    )

    run_starts = np.flatnonzero(np.diff(text_indices * 2 + is_duplicate, prepend=-1))
    bounds = chunks.cuts[np.append(run_starts, len(lengths))]
    remove_mask = is_duplicate[run_starts] & (np.diff(bounds) >= min_span_bytes)
    text_starts = chunks.cuts[chunks.offsets]
    span_text_indices = text_indices[run_starts[remove_mask]]
    starts, ends = (
        edge[remove_mask] - text_starts[span_text_indices]
        for edge in (bounds[:-1], bounds[1:])
    )
    span_offsets = np.searchsorted(span_text_indices, np.arange(len(batch) + 1))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    retained_data = chunks.data[np.repeat(~remove_mask, np.diff(bounds))]
    return {
        "doc_id": batch["doc_id"],
        "removed_bytes": np.diff(cumulative_removed),
        "spans": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        "text": pack_binary(retained_data, text_starts - cumulative_removed),
    }


def remove_duplicate_substrings(
    docs: DataFrame, chunker: GearChunker = GearChunker(), min_span_bytes: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``removed_bytes``, removed ``spans`` and deduplicated ``text`` per row.

    A chunk is a duplicate if it occurs earlier in the same text or in a document with a smaller
    ID. Only duplicate runs of at least ``min_span_bytes`` are removed, so common phrases and the
    first occurrence of a passage are retained. About 40 bytes remain at each end of a removed
    passage, where its chunks overlap the surrounding text. Spans are half-open UTF-8 byte ranges.

    Null text is returned as an empty string, and long text is never truncated. Rows with the same
    ID are not deduplicated against each other, and a row with a null ID is compared only with
    itself. Other columns are dropped, and empty input produces an empty result.
    """

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _remove_duplicate_spans(batch[rows], chunker, min_span_bytes)

    duplicate_chunks = materialize(find_duplicate_chunks(docs, chunker))
    schema = """doc_id bigint, removed_bytes bigint,
        spans array<struct<start: bigint, end: bigint>>, text string"""
    return map_batches(
        select_id_and_text(docs).join(duplicate_chunks, "doc_id", "left"),
        remove_spans,
        schema,
    )
