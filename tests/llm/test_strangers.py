"""Vectors that merely share a bucket are not taken for possible copies."""

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.cross_polytope import _balls, _candidates, hashes
from clickpulse.session import ensure_rdd_checkpoint_dir


def test_strangers_in_a_bucket_are_no_candidates(spark):
    ensure_rdd_checkpoint_dir(spark)
    x = np.random.default_rng(5).standard_normal((1500, 16))
    x[1] = x[0] + 0.01
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    grouped = rows.withColumn("grp", F.struct(F.lit(1).alias("label"), F.lit(16).alias("size")))
    members, balls = _balls(grouped.withColumn("hashes", hashes(F.col("vector"))).checkpoint())
    assert balls.count() <= 1500
    # Some 100,000 pairs share a bucket.
    assert _candidates(members).count() < 5000
