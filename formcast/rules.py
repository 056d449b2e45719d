"""Game rules, source site configuration and model feature definitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

POSITIONS = ("GK", "DF", "MF", "FW")

# Maps each fantasy position to its pitch positions.
POSITION_GROUPS = {
    "GK": ("GK",),
    "DF": ("CB", "LB", "RB"),
    "MF": ("DM", "CM", "AM", "RM", "LM"),
    "FW": ("LW", "RW", "FW"),
}

# Points per unit of each scoring event, for GK, DF, MF and FW.
STANDARD_WEIGHTS = {
    "goal": (8, 6, 5, 4),
    "assist": (6, 4, 3, 3),
    "yellow_card": (-1, -1, -1, -1),
    "red_card": (-3, -3, -3, -3),
    "start": (1, 1, 1, 1),
    "clean_sheet": (3, 3, 1, 0),
    "win": (1, 1, 1, 1),
    "saves": (1, 0, 0, 0),
    "conceded": (-1, -1, 0, 0),
}
EVENTS = tuple(STANDARD_WEIGHTS)
SAVES_PER_UNIT = 3
STARTED_VALUES = ("Y", "Y*")

# Form features are rolling means of these statistics. Window sizes count previous matches.
PLAYER_FORM_STATS = (
    "fantasy_points",
    "goals",
    "assists",
    "minutes",
    "shots",
    "xg",
    "gk_saves",
    "gk_save_pct",
    "started_num",
)
PLAYER_FORM_WINDOWS = (3, 5, 10)
TEAM_FORM_STATS = ("goals_for", "goals_against", "clean_sheet")
TEAM_FORM_WINDOW = 5
TEAM_FORM = tuple(f"team_{stat}_roll{TEAM_FORM_WINDOW}" for stat in TEAM_FORM_STATS)
OPPONENT_FORM = tuple(
    f"opponent_{stat}_roll{TEAM_FORM_WINDOW}" for stat in TEAM_FORM_STATS
)

# Features of each position's model, in the order the model expects.
SHARED_FEATURES = (
    "is_home",
    "started_num_roll5",
    "minutes_roll3",
    "minutes_roll5",
    "fantasy_points_roll3",
    "fantasy_points_roll5",
    "fantasy_points_roll10",
    *OPPONENT_FORM,
)
MODEL_FEATURES = {
    "GK": (*SHARED_FEATURES, "gk_saves_roll5", "gk_save_pct_roll5"),
    "DF": (*SHARED_FEATURES, "goals_roll5", "assists_roll5", "xg_roll5"),
    "MF": (*SHARED_FEATURES, "goals_roll5", "assists_roll5", "shots_roll5", "xg_roll5"),
    "FW": (*SHARED_FEATURES, "goals_roll5", "shots_roll5", "xg_roll5", "assists_roll5"),
}
ALL_FEATURES = (
    *SHARED_FEATURES,
    "gk_saves_roll5",
    "gk_save_pct_roll5",
    "goals_roll5",
    "assists_roll5",
    "shots_roll5",
    "xg_roll5",
)
# Features that describe the player rather than the match.
PLAYER_FEATURES = tuple(
    name for name in ALL_FEATURES if name not in ("is_home", *OPPONENT_FORM)
)
LABEL = "fantasy_points"

# Minimum average minutes over the last five matches for a player to be eligible as a pick.
MIN_MINUTES = 30
PICKS_PER_POSITION = 5


@dataclass(frozen=True)
class Rules:
    """Scoring configuration: the scored competition, position mapping and event weights."""

    league: str = "League"
    position_groups: Mapping[str, Sequence[str]] = field(
        default_factory=POSITION_GROUPS.copy
    )
    weights: Mapping[str, Sequence[float]] = field(
        default_factory=STANDARD_WEIGHTS.copy
    )


@dataclass(frozen=True)
class Site:
    """The source statistics site's base URL and seasons, newest first."""

    base_url: str = "https://stats.example"
    seasons: tuple[str, ...] = ("2025-2026", "2024-2025", "2023-2024")

    @property
    def current_season(self) -> str:
        return self.seasons[0]


STANDARD_RULES = Rules()
DEFAULT_SITE = Site()
