"""Rows as wholes: columns worked out once per row, and equal rows brought together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows that a task should compare with one another.
TASK_ROWS = 500_000


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added or replaced, each worked out once per row.

    Spark moves a filter below the projection it reads from and copies the
    projection's expressions into it, so a parsed field that is tested and
    returned is parsed again for every use. It moves no filter below a
    generator; one that makes a single row of the new values keeps the work to
    one evaluation and stays inside the same stage.
    """
    fresh = {name: f"_once_{name}" for name in columns}
    values = F.inline(F.array(F.struct(*[value.alias(fresh[name]) for name, value in columns.items()])))
    order = [*df.columns, *[name for name in columns if name not in df.columns]]
    return df.select("*", values).select(*[F.col(fresh[c]).alias(c) if c in fresh else F.col(f"`{c}`") for c in order])


def equal_rows_together(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` with all copies of a row in the same task.

    Grouping by all columns otherwise starts with a table of different rows in
    every task that reads the input. Where most rows differ, it holds nearly
    all of them, so it outgrows the memory and is written to disk without
    making the shuffle smaller.

    The session's number of shuffle partitions is raised where it would give a
    task more than about ``TASK_ROWS`` rows, so memory does not grow with the
    table. ``rows``, the most that ``df`` can have, saves counting them.
    """
    tasks = math.ceil((df.count() if rows is None else rows) / TASK_ROWS)
    more = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return df.repartition(*more, *[F.col(f"`{c}`") for c in df.columns])
