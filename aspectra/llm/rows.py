"""Python steps over rows with an id, which must come back as it was."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
             columns: str) -> DataFrame:
    """``docs.mapInPandas`` from and to rows with an ``id`` and other ``columns``.

    ``run`` gets and returns ids as text: beside a null, pandas would turn
    whole numbers into floats and round large ones.
    """
    kind = docs.schema["id"].dataType
    sent = docs.withColumn("id", F.col("id").cast("string"))
    return sent.mapInPandas(run, f"id string, {columns}").withColumn("id", F.col("id").cast(kind))
