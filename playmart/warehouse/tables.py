"""Definitions of the two staging tables and the five star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        columns: Spark SQL type by column name, in schema order. Partition columns come last.
        key: The declared primary key. It is audited but not enforced.
        required: NOT NULL columns. A null in any of them fails the write.
        sorted_by: Sort columns for each write, applied within and across its files.
        partitioned_by: Partition columns.
        hidden: SQL expressions that derive the hidden partition columns, which are not exposed to readers.
        numbered: Whether the key is a generated surrogate key whose high-water mark is tracked.
        latest_by: SQL ORDER BY expression for deduplicating on read. Only the first row per key is returned.
        compacted: Whether to rebalance before writing, to avoid small files when each task has few rows.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)
    numbered: bool = False
    latest_by: str | None = None
    compacted: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        """The names of the string columns."""
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]


EVENTS_STAGE = Table(
    "events_stage",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "int",
        "last_name": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "session_id": "bigint",
        "song": "string",
        "status": "string",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "bigint",
    },
)

SONGS_STAGE = Table(
    "songs_stage",
    {
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_location": "string",
        "artist_longitude": "double",
        "artist_name": "string",
        "duration": "double",
        "num_songs": "int",
        "song_id": "string",
        "title": "string",
        "year": "int",
    },
    compacted=True,
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key="songplay_id",
    numbered=True,
    partitioned_by=("play_date",),
    hidden={"play_date": "date(start_time)"},
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="user_id",
    required=("user_id", "first_name", "last_name"),
)

# The secondary sort on song_id avoids skew by letting a very common title span several files.
SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key="song_id",
    required=("song_id", "artist_id"),
    sorted_by=("title", "song_id"),
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key="artist_id",
    required=("artist_id", "name"),
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
    required=("start_time",),
)

STAGING_TABLES = (EVENTS_STAGE, SONGS_STAGE)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)
