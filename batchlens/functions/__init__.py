"""Column expressions shared by the operators: tokenizers and scalar helpers."""

from batchlens.functions.columns import (
    control_trim, departure_hour, render_map, utc_hour_start, utc_month, utc_year,
)
from batchlens.functions.tokenize import (
    TOKENIZERS, delimiter_tokens, nonword_tokens, normalized_tokens, with_token_frequencies,
    tokenize, whitespace_tokens,
)

__all__ = [
    "TOKENIZERS", "control_trim", "delimiter_tokens", "departure_hour",
    "nonword_tokens", "normalized_tokens", "render_map", "with_token_frequencies",
    "tokenize", "utc_hour_start", "utc_month", "utc_year", "whitespace_tokens",
]
