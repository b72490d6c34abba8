"""Columns computed by Python functions over small groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows handed to a function at once. Spark's own batches hold up to 10,000 texts;
#: working through them in small groups keeps a worker's memory low.
GROUP_ROWS = 256


def add_columns(df: DataFrame, inputs: list[str], outputs: dict[str, T.DataType], make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """``df`` with new columns ``outputs`` computed from the columns ``inputs``.

    ``make`` runs once per task and gives a function from one list of values per
    input to one list per output. A column of ``df`` that has an output's name is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in outputs]
    extra = [c for c in inputs if c in outputs]  # read under another name, since its own is replaced
    source = df.select(*[f"`{f.name}`" for f in kept], *[df[c].alias(f"__{c}") for c in extra])
    read = [f"__{c}" if c in extra else c for c in inputs]
    kinds, names, n = [to_arrow_type(t) for t in outputs.values()], [*(f.name for f in kept), *outputs], len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ROWS):
                rows = batch.slice(at, GROUP_ROWS)
                new = function(*(rows.column(rows.schema.get_field_index(c)).to_pylist() for c in read))
                yield pa.RecordBatch.from_arrays([*rows.columns[:n], *map(pa.array, new, kinds)], names)

    return source.mapInArrow(run, T.StructType([*kept, *(T.StructField(c, t) for c, t in outputs.items())]))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of ``keys`` as one table, from batches sorted by them.

    Only one group at a time is held, so groups must be bounded.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys), strict=True))
        cuts = [0, *(i for i in range(1, len(values)) if values[i] != values[i - 1]), len(values)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and values[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)
