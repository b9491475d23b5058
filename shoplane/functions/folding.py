"""Folding of look-alike spellings to one key."""

from __future__ import annotations

import unicodedata

import pandas as pd

from shoplane.operators.udfs import column_udf


def fold_text(text: str) -> str:
    """Drop differences of width, accent, case and surrounding white space."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c) != "Mn")
    return plain.casefold().strip()


def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


fold_spelling = column_udf(_fold)
