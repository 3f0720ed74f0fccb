from clickpulse.llm import minmax_hash

SCHEMA = "bucket long, set_key string, sketch struct<low: long, high: long>, of string, held long"


def test_only_members_with_untried_partners_stay_in_the_search(spark, monkeypatch):
    monkeypatch.setattr(minmax_hash, "FEW", 2)
    alike, unlike = (0, 0), (-1, -1)
    apart = [
        (1, "a", alike, "a", 2), (1, "b", alike, "b", 2),  # compared before
        (2, "c", alike, "c", 2), (2, "d", alike, "d", 2),  # not compared yet
        (3, "e", alike, "e", 2), (3, "f", unlike, "f", 2),  # too different
        (4, "g", alike, "g", 3), (4, "h", unlike, "h", 3), (4, "i", alike, "g", 3),  # a large bucket
        (5, "c", alike, "c", 2), (5, "a", unlike, "a", 2),
    ]
    tried = spark.createDataFrame([("a", "b")], "a string, b string")
    left = minmax_hash._not_settled(spark.createDataFrame(apart, SCHEMA), tried)
    assert sorted((r.bucket, r.set_key) for r in left.collect()) == [(2, "c"), (2, "d"), (4, "g"), (4, "h"), (4, "i"), (5, "c")]
