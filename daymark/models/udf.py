"""Apply a NumPy function as a pandas UDF to rows that each hold one series as arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.types import StructType


def apply_per_series(
    func: Callable[..., dict | None], result_ddl: str, **input_cols: Column
) -> Column:
    """Call ``func`` with each row's ``input_cols`` and return a struct of the ``result_ddl`` fields plus ``error``.

    Each Arrow batch contains many series. The result fields are null if ``values`` is null or empty, or if ``func``
    returns None. They are also null if it fails or returns a non-finite result, in which case ``error`` holds the
    reason, so one bad series or setting does not fail the others.
    """
    field_names = StructType.fromDDL(result_ddl).fieldNames()
    schema = StructType.fromDDL(f"{result_ddl}, error string")
    null_fields = [None] * len(field_names)

    def process_row(row: dict) -> list:
        try:
            result = (
                func(**row)
                if row["values"] is not None and len(row["values"])
                else None
            )
        except (ArithmeticError, LookupError, MemoryError, ValueError) as error:
            return [*null_fields, f"{type(error).__name__}: {error}"]
        if result is None:
            return [*null_fields, None]
        if not all(np.isfinite(result[name]).all() for name in field_names):
            return [*null_fields, "the result is not finite"]
        return [*(result[name] for name in field_names), None]

    @pandas_udf(schema)
    def process_batch(batch: pd.DataFrame) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            return pd.DataFrame(
                map(process_row, batch.to_dict("records")),
                columns=schema.fieldNames(),
                dtype=object,
            )

    # The functions are deterministic, but marking the UDF nondeterministic stops Catalyst re-evaluating it in filters.
    return process_batch.asNondeterministic()(
        struct(*[column.alias(name) for name, column in input_cols.items()])
    )
