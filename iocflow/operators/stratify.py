"""Exact stratified splits and folds that neither sort nor shuffle the rows.

Rows are ranked by a 64-bit hash of their unique integer id. The hash is one-to-one, so there are no
ties. Each stratum's split boundaries are found from histograms of the hashes, and rows are assigned
by comparing against them. The result depends only on the ids and the seed, not on partitioning.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

# Each histogram pass narrows a boundary to one of 2 ** _BITS hash buckets.
_BITS = 10

# Maps each stratum to its buckets in ascending order, as (maximum hash, row count) pairs.
_Histogram = dict[int, list[tuple[int, int]]]


@dataclass(frozen=True)
class _Boundary:
    """Search state for a stratum's ``rank``-th smallest of the ``rows`` hashes in [low, high]."""

    stratum: int
    rank: int
    rows: int
    low: int
    high: int

    @property
    def found(self) -> bool:
        return self.rank == self.rows

    @property
    def shift(self) -> int:
        """The number of low bits to drop in the next histogram pass; 0 once few hashes remain."""
        return (
            0
            if self.rows <= 1 << _BITS
            else max((self.high - self.low).bit_length() - _BITS, 0)
        )

    def narrowed(self, buckets: list[tuple[int, int]]) -> "_Boundary":
        rank, low = self.rank, self.low
        for high, count in buckets:
            if rank <= count:
                return _Boundary(self.stratum, rank, count, low, high)
            rank, low = rank - count, high + 1
        raise RuntimeError("the rows changed while they were being split")


class Strata:
    """Stratified splitter for rows with a unique bigint id and a low-cardinality integer stratum."""

    def __init__(self, rows: DataFrame, row_id: str, stratum_col: str, seed: int):
        self._rows = rows
        self._stratum = col(stratum_col)
        self._lot = xxhash64(lit(seed), col(row_id).cast("bigint"))

    @property
    def sizes(self) -> dict[int, int]:
        """The row count of each stratum."""
        return {
            key: sum(count for _, count in buckets)
            for key, buckets in self._overview.items()
        }

    def held_out(self, denominator: int) -> Column:
        """Return a boolean column marking a stratified holdout of ``ceil(n / denominator)`` rows.

        The rows are allocated to strata proportionally, using the largest remainder method.
        """
        sizes = self.sizes
        total = sum(sizes.values())
        holdout_size = -(-total // denominator)
        quotas = {key: size * holdout_size // total for key, size in sizes.items()}
        by_remainder = sorted(
            sizes, key=lambda key: (-(sizes[key] * holdout_size % total), key)
        )
        for key in by_remainder[: holdout_size - sum(quotas.values())]:
            quotas[key] += 1
        return self._parts_ahead({key: [quota] for key, quota in quotas.items()}) == 1

    def fold(self, num_folds: int) -> Column:
        """Assign folds 1 to ``num_folds``. Within a stratum, fold sizes differ by at most one."""
        ranks = {
            key: [size * fold_idx // num_folds for fold_idx in range(1, num_folds)]
            for key, size in self.sizes.items()
        }
        return self._parts_ahead(ranks) + 1

    @cached_property
    def _overview(self) -> _Histogram:
        hashes = self._rows.select(
            self._stratum.alias("key"),
            self._lot.alias("lot"),
            lit(64 - _BITS).alias("shift"),
        )
        return _build_histogram(hashes)

    def _parts_ahead(self, ranks: dict[int, list[int]]) -> Column:
        """Count the boundary ``ranks`` in each row's stratum that are at or above the row's rank."""
        sizes = self.sizes
        boundaries = [
            _Boundary(key, rank, sizes[key], -(1 << 63), (1 << 63) - 1).narrowed(
                buckets
            )
            for key, buckets in self._overview.items()
            for rank in ranks[key]
            if rank > 0
        ]
        while not all(boundary.found for boundary in boundaries):
            boundaries = self._narrow(boundaries)
        boundary_flags = [
            ((self._stratum == boundary.stratum) & (self._lot <= boundary.high)).cast(
                "int"
            )
            for boundary in boundaries
        ]
        return sum(boundary_flags, lit(0))

    def _narrow(self, boundaries: list[_Boundary]) -> list[_Boundary]:
        """Narrow each unresolved boundary with another histogram pass over its remaining range."""
        values_sql = ", ".join(
            f"({key}, {boundary.stratum}, {boundary.low}L, {boundary.high}L, {boundary.shift})"
            for key, boundary in enumerate(boundaries)
            if not boundary.found
        )
        search_ranges = self._rows.sparkSession.sql(
            f"VALUES {values_sql} AS wanted(key, stratum, low, high, shift)"
        )
        hashes = (
            self._rows.select(self._stratum.alias("stratum"), self._lot.alias("lot"))
            .join(broadcast(search_ranges), "stratum")
            .where(col("lot").between(col("low"), col("high")))
        )
        histogram = _build_histogram(hashes)
        narrowed = [
            boundary if boundary.found else boundary.narrowed(histogram[key])
            for key, boundary in enumerate(boundaries)
        ]
        if narrowed == boundaries:
            raise ValueError("row ids must be unique")
        return narrowed


def _build_histogram(hashes: DataFrame) -> _Histogram:
    """Count each key's hashes in about 2 ** _BITS buckets, collecting only the aggregates."""
    buckets = hashes.groupBy("key", expr("shiftright(lot, shift)")).agg(
        F.max("lot"), F.count("*")
    )
    histogram = defaultdict(list)
    for key, _, high, count in sorted(buckets.collect()):
        histogram[key].append((high, count))
    return dict(histogram)
