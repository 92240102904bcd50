"""What the warehouse table holds after a load, against the rows that were to be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans import worldcup as W


def load_reconciliation(enriched: DataFrame, table: DataFrame) -> DataFrame:
    """Per edition, how the ``table`` after a load differs from the run's ``enriched`` rows.

    Rows are equal if all fourteen enriched columns are; copies pair one to one.
    Of a key's rows without a partner, those that both sides have are ``changed``,
    the rest is ``missing`` from the table or ``extra`` in it.  Both sides are
    counted in one grouping, so copies combine before the shuffle."""
    columns = list(W.ENRICHED_COLUMNS)
    sides = enriched.select(*columns, F.lit(1).alias("e"), F.lit(0).alias("t")).unionByName(
        table.select(*columns, F.lit(0).alias("e"), F.lit(1).alias("t"))
    )
    equal_rows = sides.groupBy(*columns).agg(F.sum("e").alias("e"), F.sum("t").alias("t"))
    per_key = equal_rows.groupBy(*W.TARGET_KEYS).agg(
        F.sum("e").alias("e"), F.sum("t").alias("t"), F.sum(F.least("e", "t")).alias("matched")
    )
    changed = F.least("e", "t") - F.col("matched")
    return per_key.groupBy("edition").agg(
        F.sum("e").alias("n_enriched"),
        F.sum("t").alias("n_table"),
        F.sum("matched").alias("n_matched"),
        F.sum(changed).alias("n_changed"),
        F.sum(F.col("e") - F.col("matched") - changed).alias("n_missing"),
        F.sum(F.col("t") - F.col("matched") - changed).alias("n_extra"),
    )
