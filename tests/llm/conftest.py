import random

import pytest

SCHEMA = "doc_id long, text string, source string, kept string, `row` string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents: copies that differ in white space, near copies, missing, empty and
    blank texts, one long text, a repeated row, and columns named like the operators' own."""
    random.seed(11)
    words = ["".join(random.choice("aeinorst") for _ in range(random.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(random.choices(words, k=random.randint(1, 120))) for _ in range(60)]
    texts += [t.replace(" ", "\n\t", 3) for t in texts[:12]] * 2
    texts += [t + " " + random.choice(words) for t in texts[20:40]]
    texts += [None, "", " \n", "\x1c\x85 é́ 日本", "Aa # | aa\naa # |\naa # |", "the same three the same three the same three"]
    texts += [" ".join(random.choices(words, k=20_000))]
    rows = [(i * 3, t, random.choice(["a", "b", "b", "b", None]), "yes", "x", len(t or "")) for i, t in enumerate(texts)]
    random.shuffle(rows)
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def rows(documents):
    return documents.collect()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
