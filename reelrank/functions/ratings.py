"""Rating-log checks and the hash used to split ratings repeatably."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values: 0.5 to 5.0 in steps of 0.5.
STAR_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Reject reasons, in the order the checks are applied.
REJECT_REASONS = ("missing_movie", "missing_rating", "missing_time",
                  "rating_out_of_range")

TWO_DAYS_MICROS = 2 * 86_400 * 1_000_000


def reject_reason(movie_id: Column | str = "movie_id",
                  rating: Column | str = "rating",
                  rated_at: Column | str = "rated_at") -> Column:
    """The first failed check of a rating-log row, or null for a valid row."""
    movie_id, rating, rated_at = (F.col(c) if isinstance(c, str) else c
                                  for c in (movie_id, rating, rated_at))
    return (F.when(movie_id.isNull(), F.lit(REJECT_REASONS[0]))
             .when(rating.isNull(), F.lit(REJECT_REASONS[1]))
             .when(rated_at.isNull(), F.lit(REJECT_REASONS[2]))
             .when(~rating.isin(*STAR_VALUES), F.lit(REJECT_REASONS[3])))


def is_valid(movie_id: Column | str = "movie_id", rating: Column | str = "rating",
             rated_at: Column | str = "rated_at") -> Column:
    movie_id, rating, rated_at = (F.col(c) if isinstance(c, str) else c
                                  for c in (movie_id, rating, rated_at))
    return (movie_id.isNotNull() & rated_at.isNotNull()
            & F.coalesce(rating.isin(*STAR_VALUES), F.lit(False)))


def delay_micros(rated_at: Column | str = "rated_at",
                 logged_at: Column | str = "logged_at") -> Column:
    """Microseconds from the moment a rating was given to its arrival."""
    return F.unix_micros(F.col(logged_at) if isinstance(logged_at, str) else logged_at) - \
        F.unix_micros(F.col(rated_at) if isinstance(rated_at, str) else rated_at)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400 * 1_000_000)).cast("int"))


def pair_bucket(seed: int, modulus: int, user_id: Column | str = "user_id",
                movie_id: Column | str = "movie_id") -> Column:
    """Bucket 0..modulus-1 of a (user, movie) pair.

    The first 8 hex digits of md5('seed:user:movie') read as an unsigned
    integer, modulo ``modulus``. It depends only on the pair, never on
    partitioning or row order, so a split is repeatable anywhere.
    """
    user_id = F.col(user_id) if isinstance(user_id, str) else user_id
    movie_id = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    key = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"),
                      movie_id.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (h % F.lit(modulus)).cast("int")
