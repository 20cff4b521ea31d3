"""Reducing all records of a key with a fold that the user writes in Python.

A fold runs in two stages.  Where the records are, each task folds those of a key into
one state, so a key that holds a large share of all records reaches the second stage as a
few states.  There the states of a key are merged and finished.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Keys whose states a task holds before it hands them on.
HELD_KEYS = 50_000


class Fold:
    """What to do with the records of one key.  The result must not depend on their order.

    States are Python values that can be pickled.  ``add`` and ``merge`` may change the
    first state they get, and return the new one.
    """

    def start(self):
        """The state before any record."""
        raise NotImplementedError

    def add(self, state, record: dict):
        """The state with one more record, given as a dict by column name, NULL as None."""
        raise NotImplementedError

    def merge(self, state, other):
        """One state for the records of both."""
        raise NotImplementedError

    def finish(self, key, state) -> tuple | None:
        """The values of the key's row, or None for no row."""
        raise NotImplementedError


def fold_records(records: DataFrame, key: str, fold: Fold, schema: str) -> DataFrame:
    """One row of ``schema`` for each value of ``key``, NULL included, unless the fold leaves it out.

    An error in the fold ends the query.  Select the columns that the fold reads beforehand.
    """
    states_schema = T.StructType([records.schema[key], T.StructField("state", T.BinaryType())])
    out = T.StructType.fromDDL(schema)

    def fold_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key_type = {}, None

        def handed_on() -> pa.RecordBatch:
            states = pa.array([pickle.dumps(s) for s in held.values()], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(list(held), key_type), states], [key, "state"])

        for batch in batches:
            key_type = batch.schema.field(key).type
            for record in batch.to_pylist():
                k = record[key]
                held[k] = fold.add(held[k] if k in held else fold.start(), record)
            if len(held) > HELD_KEYS:
                yield handed_on()
                held.clear()
        if held:
            yield handed_on()

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, now, state, any_ = to_arrow_schema(out), None, None, False

        def rows(done: list) -> pa.RecordBatch:
            kept = [r for r in done if r is not None]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in kept], f.type) for i, f in enumerate(arrow)], schema=arrow)

        for batch in batches:
            done = []
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                new = pickle.loads(packed)
                if any_ and k == now:
                    state = fold.merge(state, new)
                    continue
                if any_:
                    done.append(fold.finish(now, state))
                now, state, any_ = k, new, True
            yield rows(done)
        if any_:
            yield rows([fold.finish(now, state)])

    states = records.mapInArrow(fold_here, states_schema)
    return states.repartition(key).sortWithinPartitions(key).mapInArrow(merge_all, out)
