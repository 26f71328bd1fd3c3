"""Input table schemas: default table names, column types and required columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


class MissingColumnsError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError`, naming the source and the columns, if any required column is missing."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source}: missing {', '.join(missing)}; found {', '.join(available) or 'no columns'}"
        )


@dataclass(frozen=True)
class TableSpec:
    """The declared schema of an input table."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def layout(self, columns: Iterable[str]) -> str:
        """Return the DDL schema for a file with these columns. Undeclared columns default to string."""
        return ", ".join(
            f"`{name.replace('`', '``')}` {self.types.get(name, 'string')}"
            for name in columns
        )

    def complete(self, rows: DataFrame) -> DataFrame:
        """Select exactly the declared columns, filling missing ones with null."""
        null_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in self.types.items()
            if name not in rows.columns
        }
        return rows.withColumns(null_columns).select(*self.types)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Validate required columns and cast declared columns to their types. Other columns pass through."""
        dtypes = dict(rows.dtypes)
        require_columns(dtypes, self.required, self.name)
        casts = {
            name: col(name).cast(dtype)
            for name, dtype in self.types.items()
            if dtypes.get(name, dtype) != dtype
        }
        return rows.withColumns(casts) if casts else rows


FINALS_PLAYERS = TableSpec(
    "finals_players",
    {"id": "bigint", "name": "string", "country": "string"},
    required=("id", "name"),
)

FINALS_MATCHES = TableSpec(
    "finals_matches",
    {
        "finals_id": "bigint",
        "src": "bigint",
        "dst": "bigint",
        "match_type": "string",
        "points": "int",
        "head2head_count": "int",
    },
    required=("src", "dst", "match_type", "points"),
)

PLAYER_OVERVIEWS = TableSpec(
    "player_overviews",
    {
        "player_id": "string",
        "first_name": "string",
        "last_name": "string",
        "birthdate": "string",
        "birthplace": "string",
        "handedness": "string",
    },
    required=(
        "player_id",
        "first_name",
        "last_name",
        "birthdate",
        "birthplace",
        "handedness",
    ),
)

TOURNAMENTS = TableSpec(
    "tournaments",
    {
        "tourn_type": "string",
        "tourn_name": "string",
        "tourn_id": "bigint",
        "tourn_location": "string",
        "tourn_start_year": "int",
        "tourn_ground": "string",
        "tourn_value": "string",
        "tourn_winner": "string",
        "winner_id": "string",
    },
    required=(
        "tourn_type",
        "tourn_name",
        "tourn_id",
        "tourn_start_year",
        "tourn_ground",
    ),
)

MATCH_SCORES = TableSpec(
    "match_scores",
    {
        "match_id": "bigint",
        "tourn_id": "bigint",
        "season": "int",
        "tourn_round": "string",
        "tourn_round_order": "int",
        "winner_id": "string",
        "loser_id": "string",
        "match_score": "string",
        "played_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    required=(
        "tourn_id",
        "tourn_round",
        "tourn_round_order",
        "winner_id",
        "loser_id",
        "match_score",
    ),
)

LISTINGS = TableSpec(
    "listings",
    {
        "id": "bigint",
        "name": "string",
        "host_id": "bigint",
        "host_name": "string",
        "neighbourhood_group": "string",
        "neighbourhood": "string",
        "latitude": "string",
        "longitude": "string",
        "room_type": "string",
        "price": "string",
        "minimum_nights": "string",
        "number_of_reviews": "string",
        "last_review": "string",
        "reviews_per_month": "string",
        "calculated_host_listings_count": "string",
        "availability_365": "int",
    },
    required=(
        "id",
        "host_id",
        "neighbourhood",
        "latitude",
        "longitude",
        "room_type",
        "price",
        "minimum_nights",
        "number_of_reviews",
        "reviews_per_month",
        "calculated_host_listings_count",
        "availability_365",
    ),
)

LISTING_UPDATES = TableSpec("listing_updates", LISTINGS.types, LISTINGS.required)

LISTING_LINES = TableSpec(
    "listing_lines",
    {"file_name": "string", "line_no": "bigint", "line": "string"},
    required=("file_name", "line_no", "line"),
)
