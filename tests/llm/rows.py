"""Small documents for the text tests.  All texts, names, numbers and keys are made up."""

import random

SCHEMA = "doc_id long, text string, score string, lang string"


def prose(seed: int, words: int) -> str:
    """Invented prose over a small vocabulary."""
    r = random.Random(seed)
    return " ".join(r.choice(("ba", "le", "no", "ti")) + r.choice(("ran", "sel", "mon", "dig", "pu")) for _ in range(words))


def documents(spark, texts):
    """Documents with ids from 0 on, and columns whose names clash with results."""
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)], SCHEMA)


#: Missing, empty and blank texts, signs only, a text longer than a piece of work, and repeated rows.
ODD = [None, "", " \t\n", "!!! ???", "é́ Σ İ ß 漢字", prose(1, 300), prose(1, 300), "x" * 3000, prose(2, 20_000)]
