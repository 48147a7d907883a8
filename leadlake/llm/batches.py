"""Run a Python function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bits of the filter that keeps unwanted texts out of a shuffle.
FILTER_BITS = 24


def map_texts(docs: DataFrame, schema: str, start: Callable[[], Callable[[list[str]], Sequence]],
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` followed by the columns that ``schema`` declares.

    ``start`` runs once in each task and returns a function that takes a list of
    texts (NULL read as empty) and returns one list or array for each new column.
    Only the named columns are read, so others may have any name. Rows are handed
    over in pieces of a few megabytes whatever the size of an Arrow batch.
    """
    kept = docs.select(*keep).schema
    out = StructType(kept.fields + _parse_datatype_string(schema).fields)
    arrow = to_arrow_schema(out)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in _pieces(batch, width):
                texts = [t or "" for t in part.column(width).to_pylist()]
                made = work(texts)
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(width)]
                columns += [m if isinstance(m, pa.Array) else pa.array(m, arrow.field(width + i).type)
                            for i, m in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*keep, text).mapInArrow(run, out)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and ``row``, which holds all columns whatever their names."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the text of their doc_id. A filter of fixed size first drops most texts that no row wants."""
    bit = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    cell, mask = F.shiftright(bit, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    wanted = rows.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    texts = (docs.select("doc_id", "text").where("doc_id IS NOT NULL").withColumn("cell", cell)
             .join(F.broadcast(wanted), "cell").where(F.col("bits").bitwiseAND(mask) != 0))
    return rows.join(texts.select("doc_id", "text"), "doc_id")


def _pieces(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``most`` bytes (one longer text stays whole)."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start, size = 0, 0
    for i, n in enumerate(sizes):
        if i > start and size + n > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(sizes):
        yield batch.slice(start)
