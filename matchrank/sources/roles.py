"""Map source file headers to canonical columns (roles) by alias."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    get,
    lit,
    reverse,
    transform,
    translate,
)

from matchrank.functions.text import WHITE_SPACE, strip


@dataclass(frozen=True)
class Role:
    """A canonical column and its normalised header aliases, in priority order."""

    name: str
    aliases: tuple[str, ...]
    kind: Literal["text", "score", "id", "as_given"] = "text"
    required: bool = False

    @property
    def missing_message(self) -> str:
        """The error message for a file that is missing this column."""
        return f"no column for {self.name}; accepted headers: {', '.join(self.aliases)}"


# Expected file names in a data folder. Matchup files are in priority order; the first one found is used.
RESULTS_FILE = "Train.csv"
MATCHUP_FILES = ("Derbies.csv", "Test.csv", "Predictions.csv")
NO_MATCHUP_FILE_MESSAGE = (
    f"no matchup file; accepted file names: {', '.join(MATCHUP_FILES)}"
)

# Metadata columns that the readers add to games. ENTRY_ORDER increases through a results file and determines a
# team's first-seen name. In multi-league tables, KEYED_BY_ID indicates whether a game's league has team ids.
ENTRY_ORDER = "entry_order"
KEYED_BY_ID = "keyed_by_id"

# Known header aliases for results files and matchup files.
GAME_ROLES = (
    Role("home_team", ("hometeam", "home_team"), required=True),
    Role("away_team", ("awayteam", "away_team"), required=True),
    Role(
        "home_score",
        ("homepts", "home_pts", "homescore", "home_score"),
        "score",
        required=True,
    ),
    Role(
        "away_score",
        ("awaypts", "away_pts", "awayscore", "away_score"),
        "score",
        required=True,
    ),
    Role("home_id", ("homeid", "home_id"), "id"),
    Role("away_id", ("awayid", "away_id"), "id"),
)
MATCHUP_ROLES = (
    Role("team1", ("team1", "teama", "home", "team_a"), required=True),
    Role("team2", ("team2", "teamb", "away", "team_b"), required=True),
    Role("match_id", ("gameid", "matchid", "id", "game_id", "match_id"), "as_given"),
    Role("team1_id", ("team1id", "team1_id"), "id"),
    Role("team2_id", ("team2id", "team2_id"), "id"),
)

# Descriptive game and matchup columns that are not inputs to ratings or predictions.
_DATE_ROLE = Role("game_date", ("game_date", "gamedate", "date"), "as_given")
GAME_DETAIL_ROLES = (
    Role("game_id", ("gameid", "game_id"), "id"),
    _DATE_ROLE,
    Role("home_conf", ("homeconf", "home_conf")),
    Role("away_conf", ("awayconf", "away_conf")),
    Role("remarks", ("remarks",)),
)
MATCHUP_DETAIL_ROLES = (
    _DATE_ROLE,
    Role("team1_conf", ("team1conf", "team1_conf")),
    Role("team2_conf", ("team2conf", "team2_conf")),
)

# All aliases are ASCII, so only ASCII letters need to be lowercased.
_NORMALISE_FROM = string.ascii_uppercase + " -"
_NORMALISE_TO = string.ascii_lowercase + "__"


class MissingColumnError(ValueError):
    """Raised when a table has no column for a required role."""


def resolve_roles(
    headers: Sequence[str], roles: Sequence[Role], source: str
) -> dict[Role, int]:
    """Map each role found in ``headers`` to its 0-based column position.

    The highest-priority matching alias is used. If several headers normalise to that alias, the last one is used.
    """
    translation_table = str.maketrans(_NORMALISE_FROM, _NORMALISE_TO)
    positions = {
        header.strip(WHITE_SPACE).translate(translation_table): i
        for i, header in enumerate(headers)
    }
    resolved = {}
    for role in roles:
        if candidates := [
            positions[alias] for alias in role.aliases if alias in positions
        ]:
            resolved[role] = candidates[0]
        elif role.required:
            raise MissingColumnError(
                f"{source}: {role.missing_message}; headers found: {list(headers)}"
            )
    return resolved


def normalise_headers(headers: Column) -> Column:
    """Trim and lowercase an array of headers, replacing spaces and hyphens with underscores, for alias matching."""
    return transform(
        headers, lambda header: translate(strip(header), _NORMALISE_FROM, _NORMALISE_TO)
    )


def role_position(normalised_headers: Column, role: Role) -> Column:
    """Return the role's 1-based position in a header array column, or null, matching as in :func:`resolve_roles`."""
    best_alias = get(array_intersect(lit(list(role.aliases)), normalised_headers), 0)
    return (
        array_size(normalised_headers)
        + 1
        - array_position(reverse(normalised_headers), best_alias)
    ).cast("int")
