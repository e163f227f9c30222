"""Digests of texts that are too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(pieces: DataFrame, key: str, order: list[str], piece: str, between: str) -> DataFrame:
    """SHA-256 of each key's pieces, in ``order`` and joined by ``between``: key and sha256.

    The pieces of a key stream through one task, which holds one batch of them at a time.
    """
    rows = pieces.repartition(key).sortWithinPartitions(key, *order).select(key, piece)
    glue = between.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done: tuple[list, list] = ([], [])
            for own, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if sha is None or own != current:
                    if sha is not None:
                        done[0].append(current)
                        done[1].append(sha.hexdigest())
                    current, sha = own, hashlib.sha256()
                else:
                    sha.update(glue)
                sha.update(text.encode())
            yield pa.record_batch([pa.array(done[0], batch[0].type), pa.array(done[1], pa.string())], names)
        if sha is not None:
            yield pa.record_batch([pa.array([current], batch[0].type), pa.array([sha.hexdigest()])], names)

    names = [key, "sha256"]
    return rows.mapInArrow(digests, f"`{key}` {rows.schema[key].dataType.simpleString()}, sha256 string")
