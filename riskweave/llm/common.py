"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import job_dir, ship_package


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: later steps see the same rows and do not recompute
    them, also after executors are lost.
    """
    path = job_dir(df.sparkSession, "corpus", name, unique=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, columns: Sequence[str], fn: Callable[..., tuple], schema: str,
             keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to the values of ``columns`` row by row inside Arrow batches.

    Strings arrive as UTF-8 bytes. The result has the columns ``keep`` of the
    input, unchanged, followed by those of ``schema``.
    """
    ship_package(df.sparkSession)
    narrow = df.select(*[F.col(f"`{c}`") for c in keep],
                       *[F.col(f"`{c}`").cast("binary").alias(f"in_{i}") if df.schema[c].dataType.typeName() == "string"
                         else F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(columns)])
    made = df.sparkSession.createDataFrame([], schema).schema
    out_schema = narrow.select(*[F.col(f"`{c}`") for c in keep]).schema
    for field in made.fields:
        out_schema = out_schema.add(field)
    kept, names, n_in = len(keep), [f.name for f in out_schema.fields], len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for part in slices(batch):
                if types is None:
                    from pyspark.sql.pandas.types import to_arrow_type
                    types = [to_arrow_type(f.dataType) for f in made.fields]
                ins = [part.column(kept + i).to_pylist() for i in range(n_in)]
                rows = [fn(*values) for values in zip(*ins)]
                outs = list(zip(*rows)) if rows else [[] for _ in types]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(kept)] + [pa.array(o, t) for o, t in zip(outs, types)], names=names)

    return narrow.mapInArrow(run, out_schema)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes``, so that long texts do not pile up in memory."""
    step = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, even where the body uses it many times."""
    return F.transform(F.array(value), body)[0]
