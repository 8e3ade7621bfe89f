"""Payload field lists and the typed layouts of the tables the jobs produce.

Payload leaves are read as text and converted with ``try_cast``: the game
sometimes sends numbers as strings, and a text leaf never makes the JSON
reader drop a whole array.  The typed layouts below are what callers get.
"""

from __future__ import annotations

# Player fields of the game-state payload, by type (52 fields besides ``id``).
ELEMENT_LONGS = [
    "assists", "bonus", "bps", "chance_of_playing_next_round", "chance_of_playing_this_round",
    "clean_sheets", "code", "cost_change_event", "cost_change_event_fall", "cost_change_start",
    "cost_change_start_fall", "dreamteam_count", "element_type", "event_points", "goals_conceded",
    "goals_scored", "minutes", "now_cost", "own_goals", "penalties_missed", "penalties_saved",
    "red_cards", "saves", "squad_number", "team", "team_code", "total_points", "transfers_in",
    "transfers_in_event", "transfers_out", "transfers_out_event", "yellow_cards",
]
# Decimal numbers the game sends as JSON strings.
ELEMENT_DECIMALS = [
    "creativity", "ep_next", "ep_this", "form", "ict_index", "influence", "points_per_game",
    "selected_by_percent", "threat", "value_form", "value_season",
]
ELEMENT_STRINGS = ["first_name", "news", "photo", "second_name", "status", "web_name"]
ELEMENT_BOOLS = ["in_dreamteam", "special"]
ELEMENT_TIMESTAMPS = ["news_added"]

ELEMENT_TYPES = {
    **{c: "bigint" for c in ELEMENT_LONGS},
    **{c: "double" for c in ELEMENT_DECIMALS},
    **{c: "string" for c in ELEMENT_STRINGS},
    **{c: "boolean" for c in ELEMENT_BOOLS},
    **{c: "timestamp" for c in ELEMENT_TIMESTAMPS},
}
ELEMENT_FIELDS = sorted(ELEMENT_TYPES)

# The snapshots table: four derived columns, then the 52 fields alphabetically.
SNAPSHOT_COLUMNS = ["element", "current_event", "datetime", "safe_web_name"] + ELEMENT_FIELDS

EVENT_TYPES = {
    "id": "bigint", "name": "string", "deadline_time": "timestamp", "finished": "boolean",
    "is_previous": "boolean", "is_current": "boolean", "is_next": "boolean",
    "deadline_time_epoch": "bigint",
}

# One played match in a player summary, in the order the history table keeps.
HISTORY_TYPES = {
    "element": "bigint", "fixture": "bigint", "opponent_team": "bigint", "total_points": "bigint",
    "was_home": "boolean", "kickoff_time": "timestamp", "team_h_score": "bigint",
    "team_a_score": "bigint", "round": "bigint", "minutes": "bigint", "goals_scored": "bigint",
    "assists": "bigint", "clean_sheets": "bigint", "goals_conceded": "bigint",
    "own_goals": "bigint", "penalties_saved": "bigint", "penalties_missed": "bigint",
    "yellow_cards": "bigint", "red_cards": "bigint", "saves": "bigint", "bonus": "bigint",
    "bps": "bigint", "influence": "double", "creativity": "double", "threat": "double",
    "ict_index": "double", "value": "bigint", "transfers_balance": "bigint", "selected": "bigint",
    "transfers_in": "bigint", "transfers_out": "bigint",
}
# Fields whose failed conversion makes a summary unusable for the history table.
HISTORY_CHECKED = ["minutes", "influence", "creativity", "threat", "ict_index"]

FIXTURE_TYPES = {
    "id": "bigint", "code": "bigint", "team_h": "bigint", "team_h_score": "bigint",
    "team_a": "bigint", "team_a_score": "bigint", "event": "bigint", "finished": "boolean",
    "minutes": "bigint", "provisional_start_time": "boolean", "kickoff_time": "timestamp",
    "event_name": "string", "is_home": "boolean", "difficulty": "bigint",
}

PICK_TYPES = {
    "element": "bigint", "position": "bigint", "multiplier": "bigint", "is_captain": "boolean",
    "is_vice_captain": "boolean", "purchase_price": "bigint", "selling_price": "bigint",
}
ENTRY_HISTORY_TYPES = {
    "event": "bigint", "points": "bigint", "total_points": "bigint", "rank": "bigint",
    "bank": "bigint", "value": "bigint", "event_transfers": "bigint",
    "event_transfers_cost": "bigint", "points_on_bench": "bigint",
}
TRANSFERS_TYPES = {
    "cost": "bigint", "status": "string", "limit": "bigint", "made": "bigint", "bank": "bigint",
    "value": "bigint",
}

# Statistics averaged over a player's previous ten matches to form features.
FORM_STATS = ["minutes", "total_points", "goals_scored", "assists", "clean_sheets",
              "goals_conceded", "saves", "bps", "ict_index"]
FORM_COLUMNS = [f"rolling_avg_{s}_element_p10" for s in FORM_STATS]
CATEGORICALS = ["element_type", "team", "opponent_team", "was_home", "was_sunday", "was_weekday",
                "was_early", "was_late"]


def text_struct(fields) -> str:
    """DDL of a struct whose leaves are all read as text."""
    return "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"


def game_state(events=(), elements=()) -> str:
    """DDL of a game-state body with only the named fields of its gameweeks and players."""
    return f"events array<{text_struct(events or ['id'])}>, elements array<{text_struct(elements or ['id'])}>, detail string"


BOOTSTRAP_DDL = (
    f"events array<{text_struct(EVENT_TYPES)}>, "
    f"elements array<{text_struct(['id'] + ELEMENT_FIELDS)}>, detail string"
)
SUMMARY_DDL = (
    f"history array<{text_struct(HISTORY_TYPES)}>, "
    f"fixtures array<{text_struct(FIXTURE_TYPES)}>, detail string"
)
PUBLIC_PICKS_DDL = (
    f"picks array<{text_struct(PICK_TYPES)}>, active_chip string, "
    f"entry_history {text_struct(ENTRY_HISTORY_TYPES)}, detail string"
)
PRIVATE_PICKS_DDL = (
    f"picks array<{text_struct(PICK_TYPES)}>, transfers {text_struct(TRANSFERS_TYPES)}, "
    "detail string"
)
