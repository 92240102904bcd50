"""Delimited files, the JDBC upsert and the bucketed table."""

import uuid

from table_rows import rows

from tablewright.operators.relational import merge_by_key
from tablewright.sinks.warehouse import write_clustered


def test_write_clustered_buckets_by_key(spark, scratch):
    df = spark.createDataFrame([(f"t{i}", 2000 + i % 3, float(i)) for i in range(40)], "team string, edition int, rank_position double")
    name = f"clustered_{uuid.uuid4().hex[:8]}"
    table = write_clustered(df, name, f"{scratch}/clustered", "team", ["team", "rank_position", "edition"], 4)
    assert rows(table) == rows(df)
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert desc.get("Num Buckets") == "4"
    assert "team" in desc.get("Bucket Columns", "")
