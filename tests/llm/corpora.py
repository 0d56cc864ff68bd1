"""Small test corpora built from synthetic words."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qi ro su ta ve wi xo yu".split()

# Names that collide with the operators' own columns, plus one that looks like a nested field.
CONFLICTING_COLUMN_NAMES = [
    *"row digest leaks spans score words size node component start ids count".split(),
    *"stratum target anchor level kept shard slot _slice _lookup_doc_id a.b".split(),
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words from a vocabulary of several thousand."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed: int, count: int = 80) -> str:
    """Generate ``count`` random words grouped into sentences."""
    words = random_words(seed, count)
    return " ".join(word + "." * (pos % 11 == 10) for pos, word in enumerate(words))


def random_toxic_text(seed: int, suffix: str = "") -> str:
    """Generate random text containing three synthetic insults."""
    words = random_words(seed, 60)
    rng = random.Random(seed)
    for pos in rng.sample(range(60), 3):
        words[pos] = rng.choice(["grumbl", "snarkt", "blorx"]) + suffix
    return " ".join(words)


LONG_TEXT = random_text(900, 40_000)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "solitary"),
    (9005, LONG_TEXT),
    (9006, random_text(901)),
    (9006, random_text(901)),
    (9006, random_text(902)),
    (None, random_text(903)),
    (None, None),
    (-9007, "Größe ÉTÉ 東京 🙂 x\x00y " + random_text(904)),
    (9008, "x" * 100_000),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows.

    Adds ``n_chars``, a null ``lang`` and the columns in ``CONFLICTING_COLUMN_NAMES``.
    """
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    n_chars = F.length("text").cast("long").alias("n_chars")
    return docs_df.select(
        "*", F.lit(None).cast("string").alias("lang"), n_chars, *extra_columns
    )


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))
