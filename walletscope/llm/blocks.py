"""Groups of any size compared in blocks, so that no task holds a whole large group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, id_column: str, blocks: Column) -> DataFrame:
    """Deal each row to one of ``blocks`` blocks of its group and repeat it for each pair of blocks it belongs to.

    Adds ``block``, and ``low`` and ``high``, the pair.  Two rows of a group meet
    under the pair of their blocks.
    """
    return (
        members.withColumn("blocks", blocks.cast("int")).withColumn("block", F.expr(f"pmod(xxhash64({id_column}), blocks)").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    )


def spanning_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label the rows and columns of a link matrix by connected component.

    Where rows and columns are the same members, the diagonal must be set.  A
    component's label is its first row.  Columns without a link get the label ``len(linked)``.
    """
    none = len(linked)
    rows, columns = np.arange(none), np.full(linked.shape[1], none)
    while True:
        columns_now = np.minimum(columns, np.where(linked, rows[:, None], none).min(0, initial=none))
        rows_now = np.minimum(rows, np.where(linked, columns_now[None, :], none).min(1, initial=none))
        if (rows_now == rows).all() and (columns_now == columns).all():
            return rows, columns
        rows, columns = rows_now, columns_now
