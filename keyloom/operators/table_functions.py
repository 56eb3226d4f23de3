"""Register one-to-many Python functions as SQL table functions (UDTFs) with a table argument.

A function receives one batch of rows at a time, in any task. SQL's ``PARTITION BY`` would give it a
whole span, but in a single task regardless of the span's size. Instead, :func:`with_history` adds
the context each row needs from its span as columns, so the function can process rows in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.keys import ColumnNames, as_column_names
from keyloom.operators.series import Series
from keyloom.operators.slots import apply_limit
from keyloom.operators.spans import with_key_columns
from keyloom.table import KeyedTable

Rows = pa.RecordBatch | pa.Table


def register_table_function(
    spark: SparkSession,
    name: str,
    func: Callable[..., Rows | Iterable[Rows]],
    schema: StructType | str,
) -> None:
    """Register ``func`` as a UDTF, callable from SQL as ``FROM name(TABLE(rows), constants...)``.

    ``func`` receives a non-empty Arrow batch of the table's rows and the constants as Python values,
    positional or named as in the SQL call. It can return any number of rows or yield large results
    in batches. Output columns are matched to ``schema`` by name and cast to its types.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    class TableFunction:
        def eval(
            self, rows: pa.RecordBatch, *args: pa.Array, **kwargs: pa.Array
        ) -> Iterator[Rows]:
            if not len(rows):
                return
            constants = {key: values[0].as_py() for key, values in kwargs.items()}
            result = func(rows, *[values[0].as_py() for values in args], **constants)
            for batch in [result] if isinstance(result, Rows) else result:
                yield batch.select(arrow_schema.names).cast(arrow_schema)

    spark.udtf.register(name, F.arrow_udtf(TableFunction, returnType=schema))


def with_history(
    table: KeyedTable,
    previous: ColumnNames = (),
    highest: ColumnNames = (),
    by: ColumnNames | None = None,
) -> DataFrame:
    """Return the key and selected columns, plus lag and running maximum columns within each span.

    For each selected column C in ``previous``, ``previous_C`` is its value in the preceding row. For
    each in ``highest``, ``highest_C`` is its maximum over all preceding rows. Both are null in the
    first row of a span.
    """
    prefix = table.key.span_prefix(by)
    df = with_key_columns(table, apply_limit(table, prefix))
    series = Series.of(df, prefix, table.key.after(prefix))
    for name in as_column_names(previous):
        series = series.shifted(name, {f"previous_{name}": -1})
    for name in as_column_names(highest):
        series = series.highest_before(f"highest_{name}", name)
    return series.to_df()
