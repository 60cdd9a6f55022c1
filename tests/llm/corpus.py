"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = "ba ke di lo mu na pe ri so tu vé zß".split()
_FUNCTION_WORDS = "the and of to in is".split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate period-terminated lines of synthetic words mixed with English function words."""
    rng = Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) + "." for start in range(0, n_words, 20)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows, *extra_columns: str):
    """Build a (`doc_id`, `text`) DataFrame, filling each extra column with its own name."""
    df = make_df(spark, "doc_id bigint, text string", rows)
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))


def labels(spark, label_col: str, rows):
    return make_df(spark, f"doc_id bigint, {label_col} int", rows)
