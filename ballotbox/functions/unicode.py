"""Unicode name normalization (NFC, lower case, white space collapsed).

Spark has no Unicode normalization function, so this one step runs as an
Arrow-batched pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors receive the UDF by value and need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name_text(value: str | None) -> str | None:
    """NFC, lower case, outer white space removed, inner runs made one space."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).lower().split())


@F.pandas_udf("string")
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalized_name(name: Column) -> Column:
    """The normalized form of a person's name, for matching registrations."""
    return _normalize_names(name)
