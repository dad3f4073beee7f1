"""Builders for small test datasets. All rows, including the malformed lines, are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import schemas
from halfstar.sources.local import local_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

HOT_ITEM_ID = 2**62 + 1
HOT_USER_ID = -(2**63)
NEW_YEAR_2009 = 1_230_768_000


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the schema of the named input table."""
    fields = (field.split() for field in schemas.TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write each table as a folder of up to three Parquet files. Omitted tables are empty."""
    for name in schemas.TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for part in range(3 if rows else 1):
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(folder)


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ratings DataFrame from (user, item, rating[, ts]) tuples, with IDs starting at 1."""
    rows_with_ids = [
        (rating_id, *row, None)[:5] for rating_id, row in enumerate(rows, 1)
    ]
    return local_table(spark, rows_with_ids, schemas.RATINGS_SCHEMA)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with skewed item and user keys, duplicates, extreme IDs and edge-case values."""
    rng = random.Random(7)
    titles = [
        "Dawn (1915)",
        "Dusk (1995)",
        "Noon (1995)",
        "Late (2018)",
        "Next (2021)",
        "1995)",
    ]
    titles += [
        "1995",
        "Pad (1999) ",
        "Span (1994-1997)",
        "Wide (１９９５)",
        "🎞 (2001🎞",
        "",
        None,
    ]
    titles += [
        '"Quoted" (1971)',
        "Sign (+199)",
        "Old (0007)",
        "Tie (2006)",
        "Tie (1994)",
    ]
    genres = [
        "Drama",
        "Comedy|Drama",
        "Drama|Comedy",
        "Drama|Drama",
        "Dark Comedy|",
        "|",
        "",
        None,
    ]
    genres += ["Docudrama| Romance", "drama||Thriller", "Ｗide|😀", "null"]
    items = [HOT_ITEM_ID, *range(-5, 55)]
    movies = [
        (item, titles[i % len(titles)], rng.choice(genres))
        for i, item in enumerate(items)
    ]
    edge_ratings = [None, math.nan, math.inf, -0.0, 0.0, -1.0, 5.5, 2.25, 3.3, 0.5, 5.0]
    edge_timestamps = [
        None,
        0,
        -1,
        -400_000,
        NEW_YEAR_2009 - 1,
        NEW_YEAR_2009,
        9_999_999_999,
    ]

    def random_rating() -> tuple:
        user = rng.choices(
            [HOT_USER_ID, rng.randrange(70), rng.randrange(100, 900)], [3, 6, 1]
        )[0]
        item = rng.choices(
            [HOT_ITEM_ID, rng.randrange(4), rng.randrange(-5, 150)], [1, 1, 1]
        )[0]
        rating = (
            rng.choice(edge_ratings) if rng.random() < 0.1 else rng.randint(1, 10) / 2
        )
        ts = NEW_YEAR_2009 - rng.randrange(10**8)
        return (
            user,
            item,
            rating,
            rng.choice(edge_timestamps) if rng.random() < 0.1 else ts,
        )

    rating_rows = [random_rating() for _ in range(3600)] + [(1, 1, 4.0, None)] * 900
    ids = [
        2**63 - 1,
        -(2**63),
        *rng.sample(range(-(10**6), 10**12), len(rating_rows) - 2),
    ]
    ratings = [
        (rating_id, *row) for rating_id, row in zip(ids, rating_rows, strict=True)
    ]

    def arrival_time(ts: int | None) -> datetime:
        delay = rng.choice([0.25, 86_400.999, 86_401, 10**7])
        return datetime.fromtimestamp((ts or NEW_YEAR_2009) + delay, UTC)

    events = [random_rating() for _ in range(500)] + rng.sample(rating_rows, 150)
    feed = [(3 * i - 100, *row, arrival_time(row[3])) for i, row in enumerate(events)]
    feed += (
        rng.sample(feed, 60)
        + [(10**15, 2, 2, 3.5, NEW_YEAR_2009, arrival_time(None))] * 350
    )

    def make_request(user: int, item: int, _: float, ts: int | None) -> tuple:
        wait_seconds = rng.choice([-1, 0, 1, 300_000, 604_800, 604_801])
        return (
            None if rng.random() < 0.1 else user,
            item,
            None if ts is None else ts - wait_seconds,
        )

    malformed = [
        "",
        " ",
        "user::film::stars::time",
        "1::2::3",
        "1::2::3::4::",
        "1:::2::3::4",
    ]
    malformed += [
        " 01 :: 002 :: 4.50 :: 0000000005 ",
        "1::2::NA::NA",
        "1::2::::",
        "1::2::NaN::4",
    ]
    malformed += [
        "1::2::4.::4",
        "1::2::.5::4",
        "1::2::-0.5::4",
        "1::2::4e0::4",
        "1::2::４::4",
    ]
    malformed += [
        "1::2::4::12345678901",
        "1234567890123456789::2::4::4",
        "1 1::2::4::4",
    ]
    malformed += [
        "1\t::2::4::4",
        "1::2::4::4\u0085",
        "-1::2::4::4",
        "1::2::4::-4",
        "::::::",
    ]
    rating_lines = malformed * 2 + [
        f"{rng.randrange(40)}::{rng.randrange(60)}::{rng.randint(0, 11) / 2}"
        f"::{NEW_YEAR_2009 - rng.randrange(10**8)}"
        for _ in range(900)
    ]
    movie_lines = [
        f"{item}::{title or ''}::{tags or ''}" for item, title, tags in movies[:45]
    ]
    movie_lines += [
        "",
        "4",
        "4::Short",
        " 5 ::Padded (2000)::War",
        "3::Odd::Name (2001)::Drama",
    ]
    movie_lines += [
        "x::No id::War",
        "::Empty id::",
        "6:::Colon (1999):::",
        '700::"New" (2009)::',
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_lines": list(enumerate(rating_lines, 1)),
        "movie_lines": list(enumerate(movie_lines, 1)),
        "rating_feed": feed,
        "score_requests": [
            (i, *make_request(*row)) for i, row in enumerate(events[::2])
        ],
    }
