"""Column-level helpers. Each returns a Spark ``Column`` built from built-in
functions, so it stays inside whole-stage code generation."""

from npaflow.functions.names import display_name, match_key, name_key, trim_spaces
from npaflow.functions.numbers import NULL_TOKENS, cell_has_digit, is_null_token, number_prefix, parse_amount
from npaflow.functions.rounding import round_half_away
from npaflow.functions.rules import (
    DEFAULT_SEGMENT_RULES,
    FOREIGN_BANKS,
    SEGMENT_LABELS,
    SUBTOTAL_LABELS,
    SUMMARY_PHRASES,
    SegmentRule,
    classify_segment,
    is_summary_name,
    subtotal_label,
)
from npaflow.functions.stats import sigma

__all__ = [
    "DEFAULT_SEGMENT_RULES",
    "FOREIGN_BANKS",
    "NULL_TOKENS",
    "SEGMENT_LABELS",
    "SUBTOTAL_LABELS",
    "SUMMARY_PHRASES",
    "SegmentRule",
    "cell_has_digit",
    "classify_segment",
    "display_name",
    "is_null_token",
    "is_summary_name",
    "match_key",
    "name_key",
    "number_prefix",
    "parse_amount",
    "round_half_away",
    "sigma",
    "subtotal_label",
    "trim_spaces",
]
