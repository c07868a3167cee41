"""Name normalisation for matching names regardless of case, accents and spacing.

Spark has no Unicode compatibility decomposition, so this one step is an
Arrow-batched pandas UDF; callers apply it to distinct names only.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name(text: str | None) -> str | None:
    """NFKD, drop combining marks, full case folding, trim and collapse whitespace."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)
