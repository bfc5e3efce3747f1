"""How document filters overlap: what each one removes, at every place it can take in the order of filters.

Each filter is stored as the table of the documents that fail it. What a filter removes after others is its table
without the documents that a table before it holds; what it fails in vain are those that such a table does hold. Both
depend on the set of earlier filters only, so each set is worked out once and serves all orders.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.session import checkpoint_root


def later_copies(docs: DataFrame, doc_id: str, content: str) -> DataFrame:
    """Rows whose content also stands under a smaller id; rows without an id are never copies.

    Only the smallest id of each content is sought, and rows then look for themselves among those ids, so thousands of
    copies of one text never meet in a task.
    """
    first = docs.groupBy(content).agg(F.min(doc_id).alias(doc_id))
    return docs.where(F.col(doc_id).isNotNull()).join(first, [doc_id, content], "left_anti")


def _orders(filters: list[str]) -> list[tuple]:
    """(number, order, step, filter's bit, bits of earlier filters) for each step of each order."""
    steps = [(order, i) for order in permutations(range(len(filters))) for i in range(len(filters))]
    return [(n, "".join(filters[f] for f in order), i + 1, 1 << order[i], sum(1 << f for f in order[:i]))
            for n, (order, i) in enumerate(steps)]


def audit(docs: DataFrame, fails: dict[str, DataFrame], key: str, part: str, lost: dict[str, str]) -> DataFrame:
    """One row for each part of `docs`, order of the filters and step in it, zeros included.

    `fails` maps one-letter filter names, six at most, to the rows of `docs` that fail them. The non-null column `key`
    tells documents apart; rows that share one count one by one. A null `part` is the empty string. `lost` maps output
    columns to boolean columns of `docs`. Columns: part, filter_order, step, and numbers of documents: kept after the
    step, removed by it, redundant (they fail its filter but went earlier), unique_fails (they fail its filter alone),
    those of `lost` (removed and so marked), and shapley, the filter's removals summed over all orders. No documents,
    no rows.
    """
    spark, filters = docs.sparkSession, list(fails)
    folder = f"{checkpoint_root(spark)}/filter-audit-{uuid.uuid4().hex}"

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    columns = [F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part")]
    marks = [F.coalesce(F.col(c), F.lit(False)).alias(name) for name, c in lost.items()]
    failing = reduce(DataFrame.unionByName, [
        stored(f"fails_{name}", fails[name].select(*columns, *marks, F.lit(1 << i).alias("bit"))) for i, name in enumerate(filters)])
    held = failing.select("key", "bit").alias("held")

    # Rows are dealt by key before they are repeated for each set of earlier filters, so the sets cost no shuffle.
    every = (1 << len(filters)) - 1
    sets = F.explode(F.sequence(F.lit(0), F.lit(every))).alias("earlier")
    went_earlier = F.expr("rows.key = held.key AND (rows.earlier & held.bit) <> 0")
    steps = failing.repartition("key").select("*", sets).where("(earlier & bit) = 0").alias("rows")
    place = ["part", "earlier", "bit"]
    removed = stored("removed", steps.join(held, went_earlier, "left_anti").groupBy(*place).agg(
        F.count("*").alias("removed"), *[F.count_if(name).alias(name) for name in lost]))
    redundant = steps.join(held, went_earlier, "left_semi").groupBy(*place).agg(F.count("*").alias("redundant"))
    survivors = docs.select(*columns).repartition("key").select("*", sets).alias("rows").join(held, went_earlier, "left_anti")
    kept = stored("kept", survivors.groupBy("part", "earlier").agg(F.count("*").alias("kept")))

    # From here on, tables hold a few hundred rows for each part.
    steps_of_orders = _orders(filters)
    orders = spark.createDataFrame(steps_of_orders, "n int, filter_order string, step int, bit int, earlier int")
    parts = kept.where("earlier = 0").select("part", F.explode(F.sequence(F.lit(0), F.lit(len(steps_of_orders) - 1))).alias("n"))
    alone = removed.where(F.col("earlier") + F.col("bit") == every).select("part", "bit", F.col("removed").alias("unique_fails"))
    after = kept.select("part", F.col("earlier").alias("applied"), "kept")
    rows = (parts.join(orders, "n").withColumn("applied", F.col("earlier") + F.col("bit"))
            .join(after, ["part", "applied"], "left").join(removed, place, "left").join(redundant, place, "left").join(alone, ["part", "bit"], "left"))
    counts = ["kept", "removed", "redundant", "unique_fails", *lost]
    rows = rows.select("part", "filter_order", "step", "bit", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")
