"""The words of a text, for the operators that work on them without leaving the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, lower-case ASCII letters, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_words(text: Column) -> Column:
    """The array of a text's words, with only A-Z lower-cased. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is much faster than ``translate``, but changes letters beyond ASCII as well.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
