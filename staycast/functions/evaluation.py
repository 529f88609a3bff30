"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(
    input_df: DataFrame, *col_names: str, **new_cols: Column
) -> DataFrame:
    """Evaluate existing or new columns exactly once per row, at this point in the query plan.

    Spark otherwise inlines an expression into every filter that references it, and defers it until after
    a join has fanned out the rows. A generator blocks both optimizations, but also prevents these
    columns from being pruned.
    """
    struct_col = F.struct(
        *col_names, *(column.alias(name) for name, column in new_cols.items())
    )
    passthrough_cols = [
        name for name in input_df.columns if name not in (*col_names, *new_cols)
    ]
    return input_df.select(*passthrough_cols, F.inline(F.array(struct_col)))
