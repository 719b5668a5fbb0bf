"""Column expressions shared by the parsers and jobs."""

from eventide.functions.numbers import strict_int, strict_long, digits_long
from eventide.functions.text import (
    char_tokens, comma_tokens, java_trim, trim_ws, word_runs, word_tokens,
)

__all__ = [
    "char_tokens", "comma_tokens", "digits_long", "java_trim", "strict_int", "strict_long",
    "trim_ws", "word_runs", "word_tokens",
]
