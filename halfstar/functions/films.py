"""Column expressions for parsing movie titles and pipe-delimited genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName


def release_year(title: ColumnOrName = "title") -> Column:
    """Extract the year from `Name (1995)`: the four digits before the last character, or null."""
    digits = F.substring(title, -5, 4)
    return F.when(digits.rlike("^[0-9]{4}$"), digits.try_cast("int"))


def genre_pieces(genres: ColumnOrName = "genres") -> Column:
    """Split `genres` on pipes into raw tokens, keeping empty and duplicate tokens."""
    return F.split(genres, r"\|", -1)


def genre_tags(genres: ColumnOrName = "genres") -> Column:
    """Return a movie's tags: the distinct, non-empty tokens of `genres`."""
    return F.array_distinct(F.array_remove(genre_pieces(genres), ""))
