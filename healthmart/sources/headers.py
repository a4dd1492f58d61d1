"""Source header names to warehouse column names."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame


class HeaderCollisionError(ValueError):
    """Two source headers normalise to the same column name."""


def normalize_header(name: str) -> str:
    """Lower snake case: accents removed, runs of anything but letters and
    digits (spaces, '/', '.', '-') become one '_', no '_' at the ends."""
    plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^0-9a-z]+", "_", plain.strip().lower()).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; fail on collisions."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise HeaderCollisionError(f"{seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)
