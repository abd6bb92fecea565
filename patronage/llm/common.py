"""Helpers shared by the corpus operators: word pattern, Arrow functions, saved results, checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from patronage.session import ensure_checkpoint_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Words whose result a Python worker remembers, at most; later ones are worked out each time.
REMEMBERED_WORDS = 150_000

# Tables up to this many rows (keys and a few numbers each) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def saved(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the shared checkpoint folder once and go on from the files."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_measured(rows: DataFrame, table: DataFrame, on: Column, how: str = "left",
                  limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with ``table``: broadcast it if it has at most ``limit`` rows, else shuffle both.

    ``table`` should be saved or cheap, since its rows are counted first.
    """
    small = table.limit(limit + 1).count() <= limit
    return rows.join(F.broadcast(table) if small else table, on, how)


def labelled_sample(labels: DataFrame, label: str, size: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``size`` rows of ``labels``, half of them positive: those whose ids hash lowest.

    Choosing before texts are joined keeps the documents where they are.
    """
    positive = F.col(label) > 0
    halves = [labels.where(part).orderBy(F.xxhash64(id_column), id_column).limit(size // 2) for part in (positive, ~positive)]
    return saved(halves[0].unionAll(halves[1]))


def text_function(function: Callable[[pa.Array], pa.Array], returns: str, rows: int = 256) -> Callable[..., Column]:
    """A column function over Arrow arrays that Spark evaluates once per row, never duplicated by the optimizer.

    ``function`` gets ``rows`` values at a time, so that only their results are
    held beside the batch that Spark sends, however long the texts are.
    """

    def by_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                yield function(batch.slice(start, rows))

    return arrow_udf(by_slices, returns).asNondeterministic()
