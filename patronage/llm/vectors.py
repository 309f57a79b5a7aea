"""Embedding vectors as whole numbers, many to a row.

Every component x becomes floor(256 * x), so that sums, distances and products are exact and the same on
every machine. Vectors are stored in blocks, which numpy takes as one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256
#: Whole numbers beyond this are too large for exact distances and products in 64 bits.
LARGEST = 1 << 25


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """The rows of ``vectors`` (embedding) whose components are all there, finite and at most
    ``LARGEST`` as whole numbers; only those of ``size`` components if it is given."""
    whole = F.forall("embedding", lambda x: F.abs(x.cast("double")) <= LARGEST / STEPS)
    return vectors.filter(whole if size is None else (F.size("embedding") == size) & whole)


def whole_numbers(embeddings: pa.ListArray, size: int) -> np.ndarray:
    """The vectors as a matrix of ``size`` columns; shorter ones end in zeros."""
    lengths = pc.list_value_length(embeddings).to_numpy(zero_copy_only=False)
    out = np.zeros((len(embeddings), size), np.int32)
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(size) < lengths[:, None]] = np.floor(STEPS * values)
    return out


def blocks(vectors: DataFrame, size: int, *others: str) -> DataFrame:
    """The usable rows of ``vectors`` in blocks of one Arrow batch: an array of each of ``others``, and
    the matrix as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = {x: pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch[x]) for x in others}
                yield pa.record_batch({**own, "vectors": [whole_numbers(batch["embedding"], size).tobytes()]})

    kinds = [f"{x} array<{vectors.schema[x].dataType.simpleString()}>" for x in others]
    return vectors.select(*others, "embedding").mapInArrow(run, ", ".join([*kinds, "vectors binary"]))


def matrix(block: pa.BinaryScalar, size: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), np.int32).reshape(-1, size)
