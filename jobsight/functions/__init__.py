"""Column expressions used across the engine."""

from .matching import is_remote, match_term, term_pattern, work_type
from .text import (UNICODE_WHITESPACE, contains_text, format_query, lower_text,
                   parse_instant, strip_text, strip_title, title_case, week_start)

__all__ = [
    "UNICODE_WHITESPACE", "contains_text", "format_query", "is_remote", "lower_text",
    "match_term", "parse_instant", "strip_text", "strip_title", "term_pattern",
    "title_case", "week_start", "work_type",
]
