import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, target string, size long, copies string, copy int, toxicity string, language string, others string, place string"
CLASH = ("t", 7, "c", 3, "x", "l", "o", "p")


def documents(spark, rows):
    """Documents whose further columns are named like those that the stages add."""
    return spark.createDataFrame([(*r, *CLASH) for r in rows], SCHEMA)


def test_stages_leave_other_columns_as_they_are(spark):
    english = ["the river and the old house were quiet this evening", "she walks to the market with her brother every morning"]
    german = ["der Fluss und das alte Haus waren heute Abend ruhig", "sie geht jeden Morgen mit ihrem Bruder zum Markt"]
    rows = [(i, f"{prose(i, 5)} {t} {t}", lang, f"s{i % 3}") for i in range(60) for lang, ts in [(("en", english), ("de", german))[i % 2]] for t in [ts[i // 2 % 2]]]
    docs = documents(spark, rows)
    for stage in (corpus_pipeline.in_one_language, corpus_pipeline.one_of_each_group, corpus_pipeline.mixed):
        if stage is corpus_pipeline.one_of_each_group:  # names rows by their place in files
            path = corpus_pipeline.new_work_dir(spark, "test")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        got = out.collect()
        assert got and all(tuple(r)[4:] == CLASH for r in got)
        assert {tuple(r)[:4] for r in got} <= set(rows)
