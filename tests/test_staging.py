"""Typing, null tokens and quarantine of staged records."""

from tablewright.operators import staging as S
from tablewright.plans.pipeline import load_batch

SCHEMA = "file_path string, record_no int, header array<string>, fields array<string>, n_fields int"


def _records(spark, files):
    data = []
    for path, (header, rows) in files.items():
        for i, fields in enumerate(rows):
            padded = fields + [None] * max(0, len(header) - len(fields))
            data.append((path, i + 1, header, padded, len(fields)))
    return spark.createDataFrame(data, SCHEMA)


STD_HEADER = ["Selección", "Pts", "PJ", "PG", "PE", "PP", "GF", "GC", "Dif", "copa_del_mundo"]


def test_standings_bind_by_header_name_and_read_tokens(spark):
    reordered = ["Pts", "Selección"] + STD_HEADER[2:]
    recs = _records(
        spark,
        {
            "a/standings.csv": (STD_HEADER, [["Brasil", "7", "3", "2", "1", "0", "7", "2", "+5", "2014"]]),
            "b/standings.csv": (reordered, [["4.0", "Chile", "3", "1", "1", "1", "NA", "3", "0", "2018"]]),
        },
    )
    rows = {r.team: r for r in S.stage_standings(recs).collect()}
    assert rows["Brasil"].points == 7 and rows["Brasil"].goal_diff == "+5" and rows["Brasil"].edition == 2014
    assert rows["Chile"].points == 4 and rows["Chile"].goals_for is None


def test_tokens_types_and_rejects(spark):
    ranking_header = ["Pos.", "V", "Selección", "Continente", "Confederación", "Total puntos"]
    recs = _records(
        spark,
        {
            "r/ranking.csv": (ranking_header, [["1", "$Null$", "Brasil", "S", "C", "1843.73"], ["2", "=", "Chile", "S", "C", "nan"]]),
            "s/standings.csv": (
                STD_HEADER,
                [
                    ["Brasil", "7", "3", "2", "1", "0", "7", "2", "+5", "2014"],
                    ["Chile", "x", "3", "1", "1", "1", "3", "3", "0", "2014"],
                    ["Peru", "", "3", "1", "1", "1", "3", "3", "0", "2014"],
                    ["Cut", "1"],
                ],
            ),
        },
    )
    tokens = {(r.file_path, r.column, r.token) for r in S.null_tokens(recs).collect()}
    assert ("r/ranking.csv", "V", "$Null$") in tokens
    assert ("r/ranking.csv", "Total puntos", "nan") in tokens
    assert ("s/standings.csv", "Pts", "") in tokens

    types = {(r.file_path, r.column): r.inferred for r in S.infer_types(recs).collect()}
    assert types[("r/ranking.csv", "Pos.")] == "bigint"
    assert types[("r/ranking.csv", "Total puntos")] == "double"
    assert types[("s/standings.csv", "Pts")] == "string"
    assert types[("s/standings.csv", "Dif")] == "bigint"

    rejects = {r.record_no: (r.reason, r.column) for r in S.stage_rejects(recs).collect()}
    assert rejects == {2: ("type", "Pts"), 3: ("missing", "Pts"), 4: ("width", None)}


def test_load_batch_splits_accepted_and_rejected(spark):
    header = ["Selección", "Pts", "PJ", "PG", "PE", "PP", "GF", "GC", "Dif", "copa_del_mundo",
              "Pos.", "Continente", "Confederación", "Total puntos"]
    good = ["Brasil", "7", "3", "2", "1", "0", "7", "2", "+5", "2014", "1", "S", "CONMEBOL", "1,843.73"]
    wide = ["Brasil", "7", "3", "2", "1", "0", "7", "2", "+12345", "2014", "1", "S", "CONMEBOL", "1"]
    recs = _records(spark, {"e/enriched.csv": (header, [good, wide, good[:3]])})
    accepted, rejected = load_batch(recs)
    (a,) = accepted.collect()
    assert (a.team, a.rank_points, a.fetched_at) == ("Brasil", 1843.73, None)
    assert {(r.record_no, r.reason) for r in rejected.collect()} == {(2, "width"), (3, "missing_or_type")}
