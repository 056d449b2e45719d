"""Fantasy scoring: points are the sum of event counts multiplied by position-specific weights."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, get, greatest, lit, when

from formcast.functions.parsing import flag, coalesce_zero, start_flag, win_flag
from formcast.rules import MODEL_FEATURES, POSITIONS, SAVES_PER_UNIT, Rules


def position_group(rules: Rules) -> Column:
    """Map `position` to a fantasy position by exact match; mixed or unknown positions map to null."""
    position = col("position")
    groups = rules.position_groups.items()
    return coalesce(
        *[when(position.isin(*members), group) for group, members in groups]
    )


def lookup_by_position(values: Mapping[str, Column | float]) -> Column:
    """Look up `position_fantasy` in `values`, returning null if there is no entry."""
    position = col("position_fantasy")
    case_expr = when(lit(False), None)
    for name, value in values.items():
        case_expr = case_expr.when(position == name, value)
    return case_expr


def position_code() -> Column:
    """Encode the fantasy position as an integer from 0 (goalkeeper) to 3 (forward)."""
    return lookup_by_position({name: code for code, name in enumerate(POSITIONS)})


def has_model_features() -> Column:
    """Check that the row has a position and that all of that position's model features are non-null."""
    not_null_checks = {
        position: expr(" AND ".join(f"{name} IS NOT NULL" for name in feature_names))
        for position, feature_names in MODEL_FEATURES.items()
    }
    return lookup_by_position(not_null_checks).otherwise(False)


def event_weight(event: str, rules: Rules) -> Column:
    """Return the points per event for the row's `position_enc`, or null if it has no position."""
    return get(lit([float(weight) for weight in rules.weights[event]]), "position_enc")


def event_counts() -> dict[str, Column]:
    """Return a count expression per event. Expects typed appearances with position and score columns."""
    goals_against = col("goals_against")
    is_goalkeeper = col("position_fantasy") == "GK"
    return {
        "goal": coalesce_zero("goals"),
        "assist": coalesce_zero("assists"),
        "yellow_card": coalesce_zero("yellow_cards"),
        "red_card": coalesce_zero("red_cards"),
        "start": start_flag().cast("double"),
        "clean_sheet": flag(goals_against == 0).cast("double"),
        "win": win_flag().cast("double"),
        "saves": coalesce_zero(
            when(is_goalkeeper, _round_down(col("gk_saves") / SAVES_PER_UNIT))
        ),
        "conceded": greatest(goals_against - 1, lit(0.0)),
    }


def total_points(counts: Mapping[str, Column], rules: Rules) -> Column:
    """Sum the event counts using the weights for the row's position; null if it has no position."""
    return sum(
        (count * event_weight(event, rules) for event, count in counts.items()),
        lit(0.0),
    )


def _round_down(value: Column) -> Column:
    # Spark's floor returns a long. Doubles too large to fit in a long are already whole numbers.
    return when(F.abs(value) < 2.0**53, floor(value)).otherwise(value)
