"""Definitions and bit packing of the classifier's 41 features."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from iocflow.functions.severity import severity_to_label
from iocflow.schema import INDICATOR_TYPES, SOURCES, THREAT_TYPES

# Countries and tag keywords that get a dedicated binary feature.
COUNTRIES = ("US", "CN", "RU", "DE", "NL", "FR", "GB", "KR", "BR", "IN", "UA", "IR")
TAG_WORDS = (
    "malware",
    "phishing",
    "botnet",
    "ransomware",
    "apt",
    "trojan",
    "spyware",
    "c2",
    "exploit",
)


def _one_hot(prefix: str, column: str, values: Sequence[str]) -> dict[str, str]:
    return {
        f"{prefix}_{value.lower()}": f"int({column} <=> '{value}')" for value in values
    }


# Each feature's SQL expression over a unified record. Training and scoring share this order.
FEATURES = {
    "severity_score": "coalesce(nanvl(severity_score, 0D), 0D)",
    **_one_hot("type", "indicator_type", (*INDICATOR_TYPES, "unknown")),
    **_one_hot("source", "source", SOURCES),
    **_one_hot("threat", "threat_type", THREAT_TYPES),
    **_one_hot("country", "country", COUNTRIES),
    "country_other": f"int(coalesce(country, '') NOT IN {('', *COUNTRIES)})",
    "has_country": "int(coalesce(country, '') != '')",
    **{
        f"tag_{word}": f"int(contains(lower(coalesce(tags, '')), '{word}'))"
        for word in TAG_WORDS
    },
    "desc_length": "least(length(coalesce(description, '')), 500) / 500",
}
FEATURE_NAMES = tuple(FEATURES)

# All other features are binary flags (0 or 1).
_CONTINUOUS_FEATURES = ("severity_score", "desc_length")


def with_features(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, all features and the ``label``. Features and label are never null."""
    feature_cols = [expr(sql).alias(name) for name, sql in FEATURES.items()]
    return records.select(
        *extra_cols, *feature_cols, severity_to_label().alias("label")
    )


def pack_features(names: Sequence[str] = FEATURE_NAMES) -> Column:
    """Pack the named features into a struct, storing the binary ones in a ``flags`` bitmask."""
    flag_names, continuous_names = _split_feature_names(names)
    bit_exprs = [
        f"shiftleft(bigint({FEATURES[name]}), {bit})"
        for bit, name in enumerate(flag_names)
    ]
    return struct(
        expr(" | ".join(["0L", *bit_exprs])).alias("flags"),
        *(expr(f"double({FEATURES[name]})").alias(name) for name in continuous_names),
    )


def unpack_feature_vector(names: Sequence[str] = FEATURE_NAMES) -> Column:
    """Build the model's feature vector from the ``pack_features`` struct in column ``packed``."""
    flag_names, continuous_names = _split_feature_names(names)
    exprs = {
        name: f"double(getbit(packed.flags, {bit}))"
        for bit, name in enumerate(flag_names)
    }
    exprs |= {name: f"packed.{name}" for name in continuous_names}
    return array_to_vector(expr(f"array({', '.join(exprs[name] for name in names)})"))


def unpacked_rows(
    packed: np.ndarray, names: Sequence[str] = FEATURE_NAMES
) -> np.ndarray:
    """Unpack rows of ``pack_features`` struct fields into a matrix of the named features."""
    flag_names, continuous_names = _split_feature_names(names)
    bitmasks = packed[:, 0].astype(np.int64)
    columns = {name: bitmasks >> bit & 1 for bit, name in enumerate(flag_names)}
    columns |= dict(zip(continuous_names, packed.T[1:], strict=True))
    return np.column_stack([columns[name] for name in names])


def _split_feature_names(names: Sequence[str]) -> tuple[list[str], list[str]]:
    return [n for n in names if n not in _CONTINUOUS_FEATURES], [
        n for n in names if n in _CONTINUOUS_FEATURES
    ]
