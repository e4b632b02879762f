"""Canonical sport labels.

Spark SQL has no Unicode normalisation, so the canonical form is computed by
a vectorised pandas UDF.  Jobs apply it to *aggregated* label tables (one row
per distinct raw label, or per key and label), never to the raw activity log,
so the Python work stays proportional to the number of distinct labels.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from perkline.functions import ship_by_value
from perkline.functions.text import col

ship_by_value(__name__)


def canonical_text(label: str | None) -> str | None:
    """NFKD, combining marks removed, lower case, white space collapsed."""
    if label is None:
        return None
    decomposed = unicodedata.normalize("NFKD", label)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    folded = " ".join(bare.lower().split())
    return folded or None


@F.pandas_udf(StringType())
def _canonical_udf(labels: pd.Series) -> pd.Series:
    uniq = labels.dropna().unique()
    mapping = {u: canonical_text(u) for u in uniq}
    return labels.map(mapping)


def canonical_label(c) -> Column:
    """Canonical form of a sport label; null for null or blank labels."""
    return _canonical_udf(col(c))


# Label tables up to this many distinct raw labels are broadcast to the
# records; larger ones are joined by a shuffle (AQE splits skewed labels).
MAX_BROADCAST_LABELS = 100_000


def attach_canonical(df, label_col: str, out_col: str = "canonical"):
    """Add the canonical form of ``label_col`` to every row of ``df``.

    The canonical form is computed once per distinct raw label and joined
    back (null-safe); the label table is broadcast only after its size has
    been counted and checked.
    """
    from perkline.operators.joins import broadcast_if_small

    labels = df.select(F.col(label_col).alias("_raw")).distinct()
    labels = labels.withColumn(out_col, canonical_label("_raw"))
    side = broadcast_if_small(labels, MAX_BROADCAST_LABELS, "label table")
    joined = df.join(side, df[label_col].eqNullSafe(side["_raw"]), "left")
    return joined.drop("_raw")
