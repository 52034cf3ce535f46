"""Whole rows that a Python function chooses by their text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts judged at once.
ROWS = 500


def keep_rows(docs: DataFrame, wanted: Callable[[list[str | None]], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs`` for whose ``text`` the function gives true.

    Rows pass through with all their columns, so that no join has to find them again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield part.filter(pa.array(wanted(part[text].to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
