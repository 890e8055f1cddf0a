"""Run a caller-supplied scorer, detector or translator over distinct inputs.

The provider is a plain function from a pandas DataFrame of input columns to
a pandas DataFrame of output columns (same length, same order). It runs in
Arrow batches inside ``mapInPandas`` over the *distinct* inputs only, spread
over ``partitions`` tasks (which also caps how many calls run at once), and
its outputs are joined back to every row with a per-row ``status``:
'ok', 'failed' when the provider raised for that input, or 'skipped' for an
input with a null. A batch that raises is retried row by row so one bad
input cannot fail its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _run_batches(provider: Callable[[pd.DataFrame], pd.DataFrame], inputs: list[str], outputs: list[str]):
    def run(batches):
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            usable = pdf[inputs].notna().all(axis=1)
            result = pd.DataFrame({c: [None] * len(pdf) for c in outputs}, dtype=object)
            status = pd.Series(["skipped"] * len(pdf), dtype=object)
            todo = pdf[usable]
            if len(todo):
                try:
                    got = provider(todo[inputs].reset_index(drop=True))
                    for c in outputs:
                        result.loc[todo.index, c] = list(got[c])
                    status.loc[todo.index] = "ok"
                except Exception:
                    for i in todo.index:
                        try:
                            got = provider(pdf.loc[[i], inputs].reset_index(drop=True))
                            for c in outputs:
                                result.at[i, c] = got[c].iloc[0]
                            status.at[i] = "ok"
                        except Exception:
                            status.at[i] = "failed"
            out = pdf[inputs].copy()
            for c in outputs:
                out[c] = result[c]
            out["status"] = status
            yield out
    return run


def enrich_with(df: DataFrame, inputs: list[str], provider: Callable[[pd.DataFrame], pd.DataFrame],
                output_schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """``df`` plus the provider's outputs and ``status`` for every row."""
    distinct = df.select(*inputs).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, *inputs)
    in_fields = [df.schema[c] for c in inputs]
    schema = T.StructType(in_fields + list(output_schema.fields) + [T.StructField("status", T.StringType())])
    outputs = [f.name for f in output_schema.fields]
    results = distinct.mapInPandas(_run_batches(provider, inputs, outputs), schema)
    renamed = results.select(*[F.col(c).alias(f"_in_{c}") for c in inputs], *outputs, "status")
    on = None
    for c in inputs:
        part = df[c].eqNullSafe(renamed[f"_in_{c}"])
        on = part if on is None else on & part
    return df.join(renamed, on, "left").drop(*[f"_in_{c}" for c in inputs])
