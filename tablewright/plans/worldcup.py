"""Layout of the tournament and ranking pages this project reads.

These are the only football-specific values of the library; every operator
takes them as arguments.
"""

# Header row of a group standings table.
STANDINGS_HEADER = ("Selección", "Pts", "PJ", "PG", "PE", "PP", "GF", "GC", "Dif")
# Pattern some text of a standings table must match.
STANDINGS_PATTERN = "Dif"
# Header row of the world ranking table.
RANKING_HEADER = ("Pos.", "V", "Selección", "Continente", "Confederación", "Total puntos")
# Site suffix and tournament prefix removed from a page title to leave the year.
TITLE_SUFFIX = " - Wikipedia, la enciclopedia libre"
TITLE_PREFIX = "Copa Mundial de Fútbol de "
# URL fragment of ranking pages.
RANKING_URL_PART = "Clasificaci"

# Our names for the standings columns, by position.
STANDINGS_COLUMNS = ("team", "points", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff")
STANDINGS_INT_COLUMNS = ("points", "played", "won", "drawn", "lost", "goals_for", "goals_against")
# Our names for the ranking columns, by position.
RANKING_COLUMNS = ("rank_position", "movement", "team", "continent", "confederation", "rank_points")

# The fourteen columns of an enriched row, in output order.
ENRICHED_COLUMNS = (
    "team", "points", "played", "won", "drawn", "lost", "goals_for", "goals_against",
    "goal_diff", "edition", "rank_position", "continent", "confederation", "rank_points",
)
# Warehouse table: the enriched columns plus the snapshot time of the standings.
TARGET_COLUMNS = ENRICHED_COLUMNS + ("fetched_at",)
TARGET_KEYS = ("team", "edition")
TARGET_DDL = (
    "team STRING, points INT, played INT, won INT, drawn INT, lost INT, goals_for INT, "
    "goals_against INT, goal_diff STRING, edition INT, rank_position DOUBLE, continent STRING, "
    "confederation STRING, rank_points DOUBLE, fetched_at TIMESTAMP_NTZ"
)
# Byte widths of the warehouse text columns.
TARGET_WIDTHS = (("team", 30), ("continent", 30), ("confederation", 30), ("goal_diff", 5))

# Header names of the semicolon-separated stage files, mapped to our names.
STAGE_NAMES = {
    "Selección": "team", "Pts": "points", "PJ": "played", "PG": "won", "PE": "drawn",
    "PP": "lost", "GF": "goals_for", "GC": "goals_against", "Dif": "goal_diff",
    "copa_del_mundo": "edition", "Pos.": "rank_position", "V": "movement",
    "Continente": "continent", "Confederación": "confederation", "Total puntos": "rank_points",
}
