"""Column expressions shared by the operators."""

from aspectra.functions.parsing import (
    BANDS,
    HIGH_FROM,
    LOW_UPTO,
    band_order,
    code_points,
    is_score_text,
    landing_day,
    line_fields,
    review_day,
    score_band,
)
from aspectra.functions.text import normalize_text, normalize_udf

__all__ = [
    "BANDS",
    "HIGH_FROM",
    "LOW_UPTO",
    "band_order",
    "code_points",
    "is_score_text",
    "landing_day",
    "line_fields",
    "normalize_text",
    "normalize_udf",
    "review_day",
    "score_band",
]
