"""Rules written in Python, applied to rows in Arrow batches.

A rule receives each row as a dict of plain Python values, with None for null and timestamps as naive UTC datetimes.
Spark handles partitioning and sorting, and each task holds one batch in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

Record = dict[str, Any]
RecordRule = Callable[[Record], Record | None]
StatefulRule = Callable[[tuple | None, Record], tuple[tuple | None, Record | None]]
StepRule = Callable[[Any, Record], Any]


def map_records(df: DataFrame, rule: RecordRule, schema: StructType | str) -> DataFrame:
    """Apply `rule` to every row and return the resulting records. None and `{}` results are dropped."""
    schema = as_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result
                for record in _iter_records(batch, batch.schema.names)
                if (result := rule(record))
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_records_with_state(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rule: StatefulRule,
    schema: StructType | str,
) -> DataFrame:
    """Call `state, result = rule(state, record)` on each key's rows in order, with an initial state of None."""
    schema = as_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = None
        for batch, key_starts in _iter_batches_with_key_starts(batches, keys):
            results = []
            for is_new_key, record in zip(
                key_starts.tolist(), _iter_records(batch, batch.schema.names)
            ):
                state, result = rule(None if is_new_key else state, record)
                if result:
                    results.append(result)
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return _sorted_by_key(df, keys, order_by).mapInArrow(process_partition, schema)


def resume_with_state(
    ticks: DataFrame, states: DataFrame, rule: StatefulRule, schema: StructType | str
) -> DataFrame:
    """Call `state, record = rule(state, tick)` on each symbol's ticks in `seq` order, resuming from `states`.

    `states` has a `symbol` and a `state` struct; symbols without a saved state start from None. The result has one
    row per `record` emitted by the rule, plus one row per `symbol` with its final `state`.
    """
    result_schema = StructType(
        [*states.schema, StructField("record", as_struct_type(schema))]
    ).toNullable()
    arrow_schema = to_arrow_schema(result_schema)
    cols = ticks.columns
    state_type = to_arrow_type(states.schema["state"].dataType, timestamp_utc=False)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbol = state = None
        for batch in batches:
            results = []
            saved_states = iter(batch["state"].drop_null().cast(state_type).to_pylist())
            for is_saved_state, tick in zip(
                _to_python_values(batch["state"].is_valid()), _iter_records(batch, cols)
            ):
                if tick["symbol"] != symbol:
                    results.append({"symbol": symbol, "state": state})
                    symbol, state = tick["symbol"], None
                state, record = (
                    (tuple(next(saved_states).values()), None)
                    if is_saved_state
                    else rule(state, tick)
                )
                if record:
                    results.append({"record": record})
            yield pa.RecordBatch.from_pylist(results, arrow_schema)
        yield pa.RecordBatch.from_pylist(
            [{"symbol": symbol, "state": state}], arrow_schema
        )

    # Saved state rows have a null seq, so they sort before their symbol's ticks.
    combined_df = ticks.unionByName(
        states.where(F.col("state").isNotNull()), allowMissingColumns=True
    )
    return (
        _sorted_by_key(combined_df, ["symbol"], ["seq"])
        .mapInArrow(process_partition, result_schema)
        .dropna("all")
    )


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: StepRule,
    initial: Column,
    output_col: str,
    input_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add `output_col` by applying `step(prev_value, record)` to each key's rows in order, starting from `initial`.

    The new column has the type of `initial`, and `input_cols` limits the columns passed to the rule. The rule is
    opaque, so each key's rows are processed sequentially. Prefer the dedicated operators for sums, products and
    linear recurrences, because those can be parallelized.
    """
    input_cols = list(df.columns if input_cols is None else input_cols)

    def scan_batch(batch: pa.RecordBatch, key_starts: np.ndarray, acc: Any) -> list:
        values = []
        for is_new_key, seed, record in zip(
            key_starts.tolist(),
            _to_python_values(batch[output_col]),
            _iter_records(batch, input_cols),
        ):
            acc = step(seed if is_new_key else acc, record)
            values.append(acc)
        return values

    return _fill_in_order(
        df.withColumn(output_col, initial), keys, order_by, output_col, scan_batch
    )


def linear_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    factor: Column,
    term: Column,
    initial: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, set to `initial` in each key's first row and `factor * prev_value + term` in later rows."""

    def scan_batch(
        batch: pa.RecordBatch, key_starts: np.ndarray, prev_value: float | None
    ) -> np.ndarray:
        factors = np.where(key_starts, 0.0, batch["_factor"].to_numpy())
        values = np.where(
            key_starts, batch[output_col].to_numpy(), batch["_term"].to_numpy()
        )
        values[0] += factors[0] * (prev_value or 0.0)
        # Hillis-Steele scan: each pass doubles the number of rows accumulated into each value.
        for stride in (2**power for power in range((len(values) - 1).bit_length())):
            values[stride:] += factors[stride:] * values[:-stride]
            factors[stride:] = factors[stride:] * factors[:-stride]
        return values

    prepared_df = df.withColumns(
        {"_factor": factor, "_term": term, output_col: initial}
    )
    return _fill_in_order(prepared_df, keys, order_by, output_col, scan_batch).drop(
        "_factor", "_term"
    )


def as_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _fill_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    scan_batch: Callable[[pa.RecordBatch, np.ndarray, Any], Sequence],
) -> DataFrame:
    """Overwrite `column` with `scan_batch(batch, key_starts, prev_value)` in each sorted batch.

    `key_starts` marks each key's first row, and `prev_value` is the last value of the previous batch.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_value = None
        for batch, key_starts in _iter_batches_with_key_starts(batches, keys):
            values = scan_batch(batch, key_starts, prev_value)
            prev_value = values[-1]
            yield batch.set_column(
                batch.schema.get_field_index(column),
                column,
                pa.array(values, batch[column].type),
            )

    return _sorted_by_key(df, keys, order_by).mapInArrow(
        process_partition, df.schema.toNullable()
    )


def _sorted_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.repartition(*map(F.col, keys)).sortWithinPartitions(*keys, *order_by)


def _iter_batches_with_key_starts(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a boolean mask marking each key's first row. Rows must be sorted by key."""
    prev_key = None
    for batch in filter(len, batches):
        key_starts = np.zeros(len(batch), dtype=bool)
        key_starts[0] = [batch[key][0].as_py() for key in keys] != prev_key
        for key in keys:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            key_starts[1:] |= codes[1:] != codes[:-1]
        prev_key = [batch[key][-1].as_py() for key in keys]
        yield batch, key_starts


def _iter_records(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> Iterator[Record]:
    columns = [_to_python_values(batch[name]) for name in column_names]
    rows = zip(*columns) if columns else [()] * len(batch)
    return (dict(zip(column_names, row)) for row in rows)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, using NumPy's much faster conversion when no nulls would be lost."""
    dtype = column.type
    preserves_nulls = pa.types.is_timestamp(dtype) or pa.types.is_string(dtype)
    is_numeric = pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    if preserves_nulls or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
