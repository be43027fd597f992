"""Groups of rows in order: places of turns in their conversation, digests of joined texts.

No group is held in memory, so a conversation or a list of ids may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.operators.transforms import positions_within_groups


def placed_turns(turns: DataFrame) -> DataFrame:
    """Columns conv, place, turn, role, text: turns numbered from 1 by turn, role and text, nulls first.

    Null roles and texts become empty.  ``conv`` is a struct around the
    conversation id, so that null ids group and join like others.
    """
    rows = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )
    return positions_within_groups(rows, ["conv"], [F.asc("turn"), F.asc("role"), F.asc("text")], "place")


def joined_sha256(pieces: DataFrame, keys: Sequence[str], order: Sequence[str], piece: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: lowercase hex of each group's pieces, in order, with separators between."""
    rows = pieces.select(*keys, *order, piece)
    schema = rows.select(*keys).schema.add("sha256", "string")
    names = list(keys)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None
        types = None
        for batch in batches:
            types = [batch.schema.field(name).type for name in names]
            done = []
            for *key, text in zip(*[batch.column(name).to_pylist() for name in (*names, piece)]):
                if key == group:
                    digest.update((separator + text).encode())
                else:
                    if digest:
                        done.append([*group, digest.hexdigest()])
                    group, digest = key, hashlib.sha256(text.encode())
            if done:
                yield _batch(done, names, types)
        if digest:
            yield _batch([[*group, digest.hexdigest()]], names, types)

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(digests, schema)


def _batch(rows: list[list], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(column, type_) for column, type_ in zip(columns, [*types, pa.string()])]
    return pa.RecordBatch.from_arrays(arrays, names=[*names, "sha256"])
