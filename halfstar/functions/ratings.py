"""Column expressions for validating and classifying star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column

# Rating scale bounds, whole-star values and rating type labels.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
WHOLE_RATING = "whole_rating"
HALF_RATING = "half_rating"


def on_scale(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating is within the valid range. False for NaN and null for null input."""
    return as_column(rating).between(LOWEST_RATING, HIGHEST_RATING)


def unusable(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating is null, NaN or out of range, so an `on_scale` filter drops it."""
    return ~on_scale(rating) | F.isnull(rating)


def rating_type(rating: ColumnOrName = "rating") -> Column:
    """Return `whole_rating` for one to five whole stars and `half_rating` for any other number."""
    rating = as_column(rating)
    return F.when(rating.isin(*WHOLE_STARS), WHOLE_RATING).when(
        rating.isNotNull(), HALF_RATING
    )
