"""Per-row labels: review key, dates, flags, tiers and sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A submission time counts as a date when it starts with yyyy-MM-dd that is
# followed by nothing, a space or a 'T'.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"


def review_key(author_id: Column, product_id: Column, submission_time: Column, review_text: Column) -> Column:
    """Lower-case hex MD5 of the four dedup fields joined with no separator,
    NULL read as empty text.  Distinct reviews can share a key ("1"+"23" and
    "12"+"3"); the dedup itself never uses it."""
    return F.md5(F.concat_ws("", author_id, product_id, submission_time, review_text))


def review_date(submission_time: Column) -> Column:
    """The calendar date at the start of ``submission_time``, else NULL.

    Impossible dates such as 2021-02-30 are NULL; so are bare years,
    ``MM/dd/yyyy`` and other text."""
    return F.when(
        submission_time.rlike(_DATE_PREFIX),
        F.try_to_date(F.substring(submission_time, 1, 10), "yyyy-MM-dd"),
    )


def recommended_flag(value: Column, truthy: Sequence[str]) -> Column:
    """True when the upper-cased value is one of ``truthy``; anything else,
    NULL included, is false.  No trimming."""
    return F.coalesce(F.upper(value).isin(list(truthy)), F.lit(False))


def price_tier(price: Column, low: float, high: float) -> Column:
    """``budget`` under ``low``, ``mid`` from ``low`` to ``high`` inclusive,
    ``premium`` otherwise, NULL price included."""
    return (
        F.when(price < F.lit(low), F.lit("budget"))
        .when(price.between(F.lit(low), F.lit(high)), F.lit("mid"))
        .otherwise(F.lit("premium"))
    )


def sentiment_bucket(rating: Column) -> Column:
    """4 and up positive, 3 neutral, anything else (NULL too) negative."""
    return (
        F.when(rating >= 4, F.lit("positive"))
        .when(rating == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def focal_flag(brand: Column, focal_spellings: Sequence[str]) -> Column:
    """Whether the lower-cased brand is a focal spelling; NULL for NULL brand.
    No trimming or accent folding."""
    return F.lower(brand).isin(list(focal_spellings))


def product_division(brand: Column, focal_spellings: Sequence[str], focal_division: str,
                     default_division: str) -> Column:
    """Product-level division: the focal brand's division, else the default."""
    return F.when(focal_flag(brand, focal_spellings), F.lit(focal_division)).otherwise(F.lit(default_division))
