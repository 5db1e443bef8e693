"""Text normalisation for case- and width-insensitive matching.

Spark SQL has no Unicode NFKC function, so normalisation is the one string
step that runs in Python.  It is offered as a plain function (used inside the
Arrow-batched matcher) and as a vectorised pandas UDF (for the built-in
matcher); neither is ever called row by row through the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(text: str | None) -> str | None:
    """NFKC first, then full Unicode lower-casing; no trimming.

    'IMAX', 'imax' and the full-width 'ＩＭＡＸ' all become 'imax'.
    """
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).lower()


@F.pandas_udf(T.StringType())
def normalize_udf(texts: pd.Series) -> pd.Series:
    """Arrow-batched :func:`normalize_text` over a string column."""
    return texts.map(normalize_text, na_action="ignore")


#: Long batches are handled in pieces of about so many characters.
PIECE = 1 << 20


def text_pieces(batches, column: str):
    """Pandas batches in pieces of whole rows, so that long texts don't need more memory."""
    for batch in batches:
        for _, piece in batch.groupby(batch[column].str.len().fillna(0).cumsum() // PIECE):
            yield piece
