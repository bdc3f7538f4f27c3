"""DataFrame steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscurrent.functions.frames import require_columns
from crosscurrent.llm.arrays import batch_slices
from crosscurrent.llm.memory import ShuffleCleaner, release_memory
from crosscurrent.session import staged

SLICE_BYTES = 2**19

# Work arrays grow with the rows as well as the bytes, so even an empty text counts as this long.
_ROW_BYTES = 256

Columns = Mapping[str, Any]
Materializer = Callable[[DataFrame], DataFrame]


def sanitized_text() -> Column:
    """The ``text`` column as valid UTF-8, and empty where it is null."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``whole_text`` alone, so that no other column can clash with a result."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts that are small enough for their work arrays to stay in the CPU cache."""
    return batch_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes)


def map_batches(
    frame: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields named arrays, which get the types of ``schema``."""
    declared = StructType.fromDDL(schema)
    large = (
        frame.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    types = to_arrow_schema(declared, prefers_large_types=large)

    def typed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(columns, types)
            # Arrow's allocator would hold on to freed buffers, beside those that NumPy's holds.
            pa.default_memory_pool().release_unused()
        # Spark keeps idle workers, and what they hold in reserve counts against the executor.
        release_memory()

    typed.__name__ = compute.__name__
    return frame.mapInArrow(typed, declared)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array, pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that ``compute(doc_ids, texts)`` makes of the documents, a slice at a time."""

    def by_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                yield compute(batch["doc_id"][rows], batch["text"][rows])

    by_slice.__name__ = compute.__name__
    return map_batches(select_id_and_text(docs), by_slice, schema)


@contextmanager
def work_tables() -> Iterator[Materializer]:
    """A function that writes a frame to the shared folder, where it stays until the block ends.

    The shuffles and broadcasts behind a written table are swept away as the work goes on.
    """
    sweeper = ShuffleCleaner()
    with ExitStack() as tables:

        def keep(frame: DataFrame) -> DataFrame:
            table = tables.enter_context(staged(frame))
            sweeper.sweep(frame.sparkSession)
            return table

        yield keep
