"""Column expression helpers for null defaults, rounding and subexpression reuse."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
UNCLASSIFIED = "Non classé"


def coalesce_unknown(value: Column | str) -> Column:
    """Replace null with 'unknown'. Empty strings are left unchanged."""
    return F.coalesce(value, F.lit(UNKNOWN))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def round_exact(value: Column, decimals: int) -> Column:
    """Round a double half-to-even on its exact binary value: 0.25 -> 0.2, 0.35 -> 0.3, 0.45 -> 0.5.

    `round` and `bround` use the shortest decimal representation, which introduces false ties;
    `format_number` is the built-in that uses the stored value.
    """
    return F.replace(F.format_number(value, decimals), F.lit(",")).cast("double")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if several conditional branches of `body` use it."""
    return F.transform(F.array(value), body)[0]


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder by its column-name arguments, per SparkContext.

    Each expression node costs several JVM calls, which a stream would otherwise repeat for every micro-batch.
    """
    cached_build = lru_cache(lambda sc, *col_names: build(*col_names))
    return wraps(build)(
        lambda *col_names: cached_build(SparkContext.getOrCreate(), *col_names)
    )
