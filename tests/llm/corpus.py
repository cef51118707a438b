"""Small corpora made up for the tests, with odd rows and columns whose names operators use themselves."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, row string, n_words long, kept boolean, word string, key string, n_chars long, class long"


def frame(spark: SparkSession, texts: dict[int, str | None] | list[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, -1, None, "the", "k", len(t or ""), 7) for i, t in rows], SCHEMA)


def words(seed: int, n: int, kinds: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def odd_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages, endless repetition and odd characters."""
    passage, base = words(1, 60), words(2, 120).split()
    near = base.copy()
    near[50] = "changed"
    return {
        1: None, 2: "", 3: " \t\n", 4: "one", 5: "one", 6: "One two three", 7: " ".join(base), 8: " ".join(near),
        9: "  ".join(base), 10: words(3, 40) + "\n" + passage + "\n" + words(4, 30), 11: passage + " " + words(5, 50),
        12: "ha " * 90, 13: words(6, 35), 14: words(6, 35), 15: words(7, 34), 16: words(7, 34),
        17: "naïve café x ▁ ΣΑΣ\x0b\x1c é \U0001f600 " + words(8, 20), 18: "x" * 5000, 19: words(9, 6000, 10**6),
        20: " ".join(base).upper(), 21: "line one is rather long here\nline one is rather long here\n\n| a | b | $$$ ***",
    }


def by_id(df: DataFrame) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
