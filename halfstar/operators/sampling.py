"""Deterministic sampling by `rating_id` and a seed, independent of row order and partitioning."""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import double
from halfstar.functions.ratings import HIGHEST_RATING, LOWEST_RATING
from halfstar.operators.quantiles import exact_quantiles

# Maximum number of digest prefixes counted per stratum in one search pass.
MAX_PREFIXES = 2**22

# Half-width of the initial search band around the expected cutoff, in standard deviations.
BAND_DEVIATIONS = 6

_DIGEST_LENGTH = 32
_HASH_PREFIX_LENGTH = 2
_MAX_DIGEST = 16**_DIGEST_LENGTH - 1
_MAX_ID = 2**63 - 1


def digest(salt: str) -> str:
    """Return SQL for the sampling key: the hex MD5 of `salt` and the row's `rating_id`."""
    return f"md5(concat(X'{salt.encode().hex()}', CAST(CAST(rating_id AS string) AS binary)))"


def ticket(salt: str) -> str:
    """Return SQL for the first byte of `digest`: cheap to store, and enough for nearly all rows."""
    return f"CAST(conv(left({digest(salt)}, {_HASH_PREFIX_LENGTH}), 16, 10) AS int)"


def bernoulli_sample(
    ratings: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Sample each row with probability `fraction`, so every group retains about that fraction."""
    num_buckets = 2**32
    bucket = F.pmod(F.xxhash64(F.lit(seed), "rating_id"), F.lit(num_buckets))
    return ratings.filter(bucket < int(fraction * num_buckets))


def mark_stratified_sample(
    ratings: DataFrame,
    share: Fraction | float,
    salt: str,
    ticket_column: str | None = None,
) -> DataFrame:
    """Add `stratum` (the rating's quartile bucket) and `held` (whether the row is sampled).

    From each stratum of n rows, exactly the `ceil(share * n)` with the smallest `digest` are
    sampled, with ties broken by ascending `rating_id`. All ratings must be within the rating scale.
    The rows are neither sorted nor shuffled: counting passes find each stratum's cutoff digest,
    after which `held` is a simple comparison. If `ticket_column` holds the precomputed hash prefix
    (`ticket`) for this salt, only the rows near a cutoff are rehashed.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"the share to draw must be above 0 and at most 1, not {share}"
        )
    stratum_sql, sizes = _strata(ratings)
    stratified = ratings.withColumn("stratum", F.expr(stratum_sql))
    if not sizes:
        return stratified.withColumn("held", F.lit(False))
    predicates = _DigestPredicates(salt, ticket_column)
    cutoffs = _find_cutoffs(stratified, predicates, sizes, Fraction(str(share)))
    cutoff_cases = " ".join(
        f"WHEN {stratum} THEN struct('{cutoff.digest}' AS digest, {cutoff.rating_id}L AS rating_id)"
        for stratum, cutoff in sorted(cutoffs.items())
    )
    exact_check = f"struct({digest(salt)} AS digest, rating_id) <= CASE stratum {cutoff_cases} END"
    below_min = predicates.surely_before(min(cutoffs.values()).digest)
    within_max = predicates.possibly_up_to(max(cutoffs.values()).digest)
    return stratified.withColumn(
        "held", F.expr(f"{within_max} AND ({below_min} OR {exact_check})")
    )


class _Cutoff(NamedTuple):
    """Inclusive upper bound on the (digest, rating_id) of a stratum's sampled rows."""

    digest: str
    rating_id: int = _MAX_ID


class _DigestPredicates(NamedTuple):
    """Cheap SQL predicates on a row's digest, using the precomputed hash prefix if available."""

    salt: str
    ticket_column: str | None

    def surely_before(self, bound: str) -> str:
        return self._compare("<", bound)

    def possibly_up_to(self, bound: str) -> str:
        return self._compare("<=", bound)

    def _compare(self, operator: str, bound: str) -> str:
        if self.ticket_column:
            return f"{self.ticket_column} {operator} {int(bound[:_HASH_PREFIX_LENGTH], 16)}"
        return f"{digest(self.salt)} {operator} '{bound}'"


class _Band(NamedTuple):
    """A digest range searched for a cutoff by counting rows per prefix of the given `length`."""

    first: str
    last: str
    length: int

    @classmethod
    def covering(cls, first: int, last: int) -> "_Band":
        """Return a prefix-aligned band, using the longest prefixes that `MAX_PREFIXES` allows."""
        first = max(first, 0)
        last = min(last, _MAX_DIGEST)
        length = _DIGEST_LENGTH
        while (last - first) // 16 ** (_DIGEST_LENGTH - length) >= MAX_PREFIXES:
            length -= 1
        return cls(
            _pad(f"{first:032x}"[:length], "0"),
            _pad(f"{last:032x}"[:length], "f"),
            length,
        )

    @classmethod
    def likely(cls, quota: int, n: int) -> "_Band":
        """Return a band around the expected cutoff, at `quota / n` of the uniform digest range."""
        margin = math.ceil(BAND_DEVIATIONS * (math.sqrt(quota) + 1))
        return cls.covering(
            *(_MAX_DIGEST * (quota + sign * margin) // n for sign in (-1, 1))
        )


def _pad(prefix: str, digit: str) -> str:
    return prefix.ljust(_DIGEST_LENGTH, digit)


def _strata(ratings: DataFrame) -> tuple[str, dict[int, int]]:
    """Return SQL for a row's stratum and the size of each. Equal quartiles merge their strata."""
    quantiles = exact_quantiles(
        ratings, "rating", (0, 0.25, 0.5, 0.75, 1), LOWEST_RATING, HIGHEST_RATING
    )
    bounds = [
        upper for lower, upper in pairwise(quantiles[:-1]) if upper.value > lower.value
    ]
    ends = [0, *(quantile.n_at_or_below for quantile in bounds + quantiles[-1:])]
    sizes = {
        i: end - start for i, (start, end) in enumerate(pairwise(ends)) if end > start
    }
    indicators = [f"CAST(rating > {double(bound.value)} AS int)" for bound in bounds]
    return " + ".join(indicators) or "0", sizes


def _find_cutoffs(
    stratified: DataFrame,
    predicates: _DigestPredicates,
    sizes: Mapping[int, int],
    share: Fraction,
) -> dict[int, _Cutoff]:
    """Find each stratum's cutoff. One pass nearly always suffices; otherwise adjust the band."""
    quotas = {stratum: math.ceil(share * n) for stratum, n in sizes.items()}
    bands = {stratum: _Band.likely(quotas[stratum], n) for stratum, n in sizes.items()}
    cutoffs = {}
    while bands:
        found = _find_prefixes_at_quota(stratified, predicates, bands, quotas)
        searched = bands
        bands = {}
        for stratum, band in searched.items():
            row = found.get(stratum)
            if row is None:
                bands[stratum] = _Band.covering(int(band.last, 16), _MAX_DIGEST)
            elif row.prefix is None:
                bands[stratum] = _Band.covering(0, int(band.first, 16))
            elif row.still_needed == row.n:
                cutoffs[stratum] = _Cutoff(_pad(row.prefix, "f"))
            elif band.length < _DIGEST_LENGTH:
                bands[stratum] = _Band.covering(
                    *(int(_pad(row.prefix, fill), 16) for fill in "0f")
                )
            else:
                tie_filter = f"stratum = {stratum} AND {digest(predicates.salt)} = '{row.prefix}'"
                sampled = (
                    stratified.filter(tie_filter)
                    .orderBy("rating_id")
                    .limit(row.still_needed)
                )
                cutoffs[stratum] = _Cutoff(
                    row.prefix, sampled.agg(F.max("rating_id")).first()[0]
                )
    return cutoffs


def _find_prefixes_at_quota(
    stratified: DataFrame,
    predicates: _DigestPredicates,
    bands: Mapping[int, _Band],
    quotas: Mapping[int, int],
) -> dict[int, Row]:
    """Find the `prefix` at which each stratum reaches its quota.

    Each result has the prefix's row count `n` and how many of those rows are `still_needed`.
    The prefix is null if the quota is reached before the band; the stratum is omitted if after it.
    """
    prefix_cases = " ".join(
        f"WHEN stratum = {stratum} AND digest >= '{band.first}' THEN left(digest, {band.length})"
        for stratum, band in bands.items()
    )
    last_cases = " ".join(
        f"WHEN {stratum} THEN '{band.last}'" for stratum, band in bands.items()
    )
    quota_cases = " ".join(
        f"WHEN {stratum} THEN {quotas[stratum]}L" for stratum in bands
    )
    below_min = predicates.surely_before(min(band.first for band in bands.values()))
    counts = (
        stratified.filter(
            predicates.possibly_up_to(max(band.last for band in bands.values()))
        )
        .selectExpr(
            "stratum", f"if({below_min}, '', {digest(predicates.salt)}) AS digest"
        )
        .filter(f"digest <= CASE stratum {last_cases} END")
        .groupBy("stratum", F.expr(f"CASE {prefix_cases} END AS prefix"))
        .agg(F.expr("count(*) AS n"))
    )
    running_n = F.sum("n").over(
        Window.partitionBy("stratum").orderBy(F.asc_nulls_first("prefix"))
    )
    quota = F.expr(f"CASE stratum {quota_cases} END")
    remaining = counts.withColumn("still_needed", quota - running_n + F.col("n"))
    return {
        row.stratum: row
        for row in remaining.filter("still_needed BETWEEN 1 AND n").collect()
    }
