"""Tables that the micro-batches of a stream add to."""

import os
import random

from pyspark.sql import functions as F

from shoplake.operators.ordering import dense_row_numbers, rank_desc

SCHEMA = "day int, item int, n bigint, amount double"


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_positions_over_many_ranges_match_sorting(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice("ab"), draw.choice([0, 0, 0, draw.randrange(200)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    want = {}
    for group in "ab":
        values = sorted((v for _, g, v in rows if g == group), reverse=True)
        want |= {(group, v): values.index(v) + 1 for v in set(values)}
    assert {((r.g, r.v), r.rank) for r in rank_desc(df, "v", "rank", ["g"]).collect()} == set(want.items())
    keys = df.select((F.col("id") * 7 - 900).alias("k"))
    numbered = dense_row_numbers(keys.unionByName(keys), "k").orderBy("k").collect()
    assert [tuple(r) for r in numbered] == [(i * 7 - 900, i + 1) for i in range(3000)]
