"""Small test corpora. All words, names and numbers in them are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "shard salt row score start end seed node spans size kept label ids place value kind".split()


def random_words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int, syllables=SYLLABLES) -> str:
    return " ".join(random_words(rng, count, syllables))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def make_corpus_with_duplicates(seed: int = 0) -> list[tuple[int, str | None]]:
    """Build a corpus of exact and near duplicates, shared passages and edge cases, with shuffled IDs."""
    rng = random.Random(seed)
    shared_passage = prose(rng, 70)
    original = prose(rng, 300)
    long_text = prose(rng, 120_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "two words",
        "\0" * 80,
        "\0" * 81,
        "a" * 3000,
        "a" * 70,
        "ab " * 400,
    ]
    texts += [
        "ab " * 60,
        "語" * 200,
        "言" + "語" * 30,
        long_text,
        f"start {long_text[300_000:]}",
        original.upper(),
    ]
    texts += [f"{'w' * 5000} {shared_passage} {'v' * 70}"] * 2 + [
        original.replace(" ", "\n \x0b")
    ]
    texts += [original] * 5 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(25)
    ]
    texts += [
        f"{prose(rng, rng.randint(0, 60))} {shared_passage} {prose(rng, rng.randint(0, 60))}"
        for _ in range(80)
    ]
    texts += [
        " ".join(original.split(" ")[100 : 100 + count]) for count in (49, 50, 51)
    ]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    ids = [*rng.sample(range(-500, 500), len(texts) - 2), 2**63 - 1, -(2**63)]
    return list(zip(rng.sample(ids, len(ids)), texts))


def make_documents_df(
    spark: SparkSession, rows, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) rows and add the `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(rows, f"{id_column} long, text string").coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def with_duplicates_and_null_id(rows: list[tuple]) -> list[tuple]:
    """Return `rows` plus two duplicate rows and one row with a null ID."""
    return [*rows, rows[-1], rows[len(rows) // 2], (None, rows[-1][1])]
