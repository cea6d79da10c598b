import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from soundframe.operators.ranking import dense_codes, global_rank


def test_global_rank_matches_sorted_order(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"row_id": np.arange(5000), "v": rng.integers(0, 50, 5000).astype(float)})
    df = spark.createDataFrame(pdf).repartition(5)
    ranked = global_rank(df, [F.col("v").desc(), F.col("row_id")], "rank", num_partitions=7).toPandas()
    want = pdf.sort_values(["v", "row_id"], ascending=[False, True]).reset_index(drop=True)
    want["rank"] = np.arange(1, len(want) + 1)
    got = ranked.sort_values("rank").reset_index(drop=True)
    assert got["row_id"].tolist() == want["row_id"].tolist()
    assert got["rank"].tolist() == want["rank"].tolist()


def test_dense_codes_follow_code_points(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("é",)], "s string")
    got = {r.s: r.code for r in dense_codes(df, [F.col("s")], "code").collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "é": 3}


def test_dense_codes_have_no_gaps(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).cast("string").alias("s"))
    codes = {r.s: r.code for r in dense_codes(df, [F.col("s")], "code").collect()}
    assert codes == {s: i for i, s in enumerate(sorted(map(str, range(500))))}
