"""Widening a table with the results of a caller's Python lookup.

The lookup runs once per distinct key, in Arrow batches on the executors
(``mapInPandas``), never per row and never on the driver; its results are
joined back on the key with NULL-safe equality, so every input row is kept.
Few results are sent to all tasks: the rows then stay where they are, and a key
that most rows have does not bring them together in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlake.operators.sizing import broadcast_if_small
from eventlake.session import computed_once

# Lookup results above which the rows are brought to them instead.
RESULT_BROADCAST_LIMIT = 100_000


def enrich_with(
    df: DataFrame,
    key_cols: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    out_schema: T.StructType,
) -> DataFrame:
    """``df`` plus the columns ``fn`` returns for each distinct key.

    ``fn`` takes a pandas frame of key columns and returns a frame with the
    key columns followed by the fields of ``out_schema``, one row per key.
    """
    keys = df.select(*key_cols).distinct()
    key_fields = [keys.schema[c] for c in key_cols]
    result_schema = T.StructType(key_fields + list(out_schema.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)[result_schema.fieldNames()]

    # Stored, so that counting the results does not ask for them twice.
    looked_up = computed_once(keys.mapInPandas(run, result_schema))
    looked_up = broadcast_if_small(looked_up, looked_up.count(), RESULT_BROADCAST_LIMIT)
    renamed = looked_up.select(*[looked_up[c].alias(f"_k_{c}") for c in key_cols], *out_schema.fieldNames())
    cond = None
    for c in key_cols:
        eq = df[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    return df.join(renamed, cond, "left").select(*df.columns, *out_schema.fieldNames())
