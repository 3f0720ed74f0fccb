"""Small document tables with odd rows, made up for the tests."""

import random

WORDS = ["river", "stone", "Lamp", "green", "walks", "seven", "often", "quiet", "market", "paper", "cloud", "winter", "opens", "bright"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


def documents(spark, rows):
    """``(doc_id, text, lang, source)`` rows with extra columns whose names clash with result columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, kept string, bucket string"
    return spark.createDataFrame([(*r, None, "x", "y", "z", "b") for r in rows], schema)


ODD = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\n ", "en", "a"),
    (9004, "123 ... !!", None, None),
    (None, "a row without an id", "en", "a"),
    (9005, "one", "en", "a"),
    (9005, "one", "en", "a"),
]
