"""Header normalisation: raw page or CSV header text -> column name.

Two headers are mapped exactly, before any folding; every other header is
folded with compatibility decomposition (NFKD), non-ASCII code points are
dropped, each character outside ``[A-Za-z0-9_]`` becomes one ``_`` and the
result is lower-cased.  Runs of ``_`` are kept and nothing is trimmed, so
``Preço Médio (R$)`` gives ``preco_medio__r__``.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# exact raw headers with a fixed column name (matched before any folding)
HEADER_OVERRIDES = {
    "Part. (%)": "percentual_participacao",
    "Qtde. Teórica": "qtde_teorica",
}

# the five portfolio columns of a page, by their raw header text
PAGE_HEADERS = ["Código", "Ação", "Tipo", "Qtde. Teórica", "Part. (%)"]
# the cumulative-weight column that theoretical pages may add
CUMULATIVE_HEADER = "Part. (%)Acum."

# column names of a raw snapshot after normalisation, in file order
SNAPSHOT_COLUMNS = ["codigo", "acao", "tipo", "qtde_teorica", "percentual_participacao"]

_NOT_WORD = re.compile(r"[^a-zA-Z0-9_]")


def normalize_header(text: str | None) -> str | None:
    if text is None:
        return None
    if text in HEADER_OVERRIDES:
        return HEADER_OVERRIDES[text]
    folded = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    return _NOT_WORD.sub("_", folded).lower()


def normalize_headers(names: list[str]) -> list[str]:
    """Normalise a header row; two positions with one name are rejected."""
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _normalize_array(headers: pd.Series) -> pd.Series:
    return headers.map(
        lambda arr: None if arr is None else [normalize_header(h) for h in arr]
    )


@F.pandas_udf(T.StringType())
def _normalize_one(headers: pd.Series) -> pd.Series:
    return headers.map(normalize_header)


def normalize_header_array(c: Column | str) -> Column:
    """Column of ``array<string>`` headers -> normalised names, position by position.

    A Python helper over header rows only (one per file or page), never data lines.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _normalize_array(c)


def normalize_header_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return _normalize_one(c)


def has_collision(normalized: Column | str) -> Column:
    """True when two positions of a normalised header share a name."""
    normalized = F.col(normalized) if isinstance(normalized, str) else normalized
    return F.size(F.array_distinct(normalized)) < F.size(normalized)
