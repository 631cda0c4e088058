"""Current versions of streamed order lines as a changelog.

Order lines arrive as files in landing order.  A later delivery of a
``row_id`` replaces the earlier one and identical copies count once, so an
aggregate over a stream of lines must be able to take a line's old values
back.  ``changelog`` keeps, for every ``row_id`` in Spark's state store
(which is partitioned by key, checkpointed, and can live in RocksDB on a
cluster), the version currently counted, and emits signed rows: ``-1`` with the values that
stop counting and ``+1`` with the values that start counting.  Summing
``sign * value`` per group in a downstream streaming aggregation therefore
always gives the aggregate over the current version of every line, however
late or often a line is re-delivered, and the result does not depend on
arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _type_of(schema: T.StructType, name: str) -> T.DataType:
    return schema[name].dataType


ROW_BLOCK = 4096


def changelog(lines: DataFrame, columns: list[str], version_col: str = "loaded_at",
              block_size: int = ROW_BLOCK) -> DataFrame:
    """Signed changelog of the current version per ``row_id``.

    ``columns`` are the line values downstream aggregates need; the output has
    ``row_id``, ``sign`` and those columns.  Deliveries older than the counted
    version, and copies of it, produce nothing.

    State is kept per block of ``block_size`` consecutive row ids rather than
    per row id: the state function then runs once per touched block on a
    pandas frame (vectorized merge of the block's stored versions with the new
    deliveries) instead of once per line, and the block's versions are held
    as one Arrow-serialized value.
    """
    keep = [c for c in columns if c not in ("row_id", version_col)]
    schema = lines.schema
    out_schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("sign", T.IntegerType())]
                              + [T.StructField(c, _type_of(schema, c)) for c in keep])
    state_schema = T.StructType([T.StructField("versions", T.BinaryType())])
    stored_cols = ["row_id", version_col, *keep]
    out_cols = ["row_id", "sign", *keep]

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        frames = [b for b in batches if len(b)]
        if not frames:
            return
        incoming = (pd.concat(frames, ignore_index=True)[stored_cols]
                      .sort_values(["row_id", version_col], kind="stable")
                      .drop_duplicates("row_id", keep="last"))
        if state.exists:
            stored = pa.ipc.open_stream(state.get[0]).read_all().to_pandas()
        else:
            stored = incoming.iloc[0:0]
        known = incoming.merge(stored[["row_id", version_col]], on="row_id", how="left",
                               suffixes=("", "_stored"))
        previous = known[f"{version_col}_stored"]
        newer = known.loc[previous.isna() | (known[version_col] > previous), "row_id"]
        if newer.empty:
            return
        replaced = stored["row_id"].isin(newer)
        arriving = incoming[incoming["row_id"].isin(newer)]
        out = pd.concat([stored[replaced].assign(sign=-1), arriving.assign(sign=1)], ignore_index=True)
        kept = pd.concat([stored[~replaced], arriving], ignore_index=True)
        table = pa.Table.from_pandas(kept, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
        yield out[out_cols]

    block = F.floor(F.col("row_id") / F.lit(block_size)).cast("bigint")
    return (lines.select(block.alias("_row_block"), "row_id", version_col, *keep)
                 .groupBy("_row_block")
                 .applyInPandasWithState(step, out_schema, state_schema, "append",
                                         GroupStateTimeout.NoTimeout))


def _plain(value):
    """Values as the state store expects them (None for missing)."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if hasattr(value, "item"):
        return value.item()
    return value


def signed(column: str) -> F.Column:
    """A changelog value with the sign of its row (+1 counts, -1 retracts)."""
    return F.col("sign") * F.col(column)


def signed_count(condition: F.Column) -> F.Column:
    """Signed count of changelog rows meeting ``condition``."""
    return F.sum(F.when(condition, F.col("sign")).otherwise(0))
