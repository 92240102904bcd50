"""The warehouse-table audits written as plain SQL over ``group_target``.

They restate what the relational operators return when run on the warehouse
table, as a cross-check.  The dialect is DuckDB's, with the table registered
under its own name; ``DISTINCT`` and ``GROUP BY`` treat NULLs as equal, as the
audits require.
"""

_ALL = (
    "team, points, played, won, drawn, lost, goals_for, goals_against, goal_diff, edition, "
    "rank_position, continent, confederation, rank_points, fetched_at"
)

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_ALL} FROM group_target"

DUPLICATE_AUDIT_SQL = f"""SELECT n_rows, n_distinct, n_rows > n_distinct AS has_duplicates FROM
  (SELECT count(*) AS n_rows FROM group_target),
  (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT {_ALL} FROM group_target))"""

DUPLICATE_GROUPS_SQL = f"""SELECT team, edition, points, rank_position, fetched_at, count(*) AS n
FROM group_target GROUP BY {_ALL} HAVING count(*) >= 2"""

TARGET_KEY_CONFLICTS_SQL = f"""SELECT team, edition, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM group_target d
                              WHERE d.team = g.team AND d.edition IS NOT DISTINCT FROM g.edition)) AS n_distinct
FROM group_target g GROUP BY team, edition HAVING count(*) >= 2"""

SORT_BY_RANK_SQL = """SELECT row_number() OVER (ORDER BY rank_position ASC NULLS LAST, team, edition) AS pos,
       team, edition, rank_position
FROM group_target"""

TARGET_SQL = {
    "distinct_rows": DISTINCT_ROWS_SQL,
    "duplicate_audit": DUPLICATE_AUDIT_SQL,
    "duplicate_groups": DUPLICATE_GROUPS_SQL,
    "target_key_conflicts": TARGET_KEY_CONFLICTS_SQL,
    "sort_by_rank": SORT_BY_RANK_SQL,
}
