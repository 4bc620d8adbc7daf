import random

import pytest

SCHEMA = "doc_id long, source string, text string, size string, hash int, row int, word string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: exact and near copies, shared lines, names of licenses, odd and very long ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    plain = ["\n".join(line(rng.randint(3, 25)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    near = [plain[0] + " more", plain[1].upper(), plain[2], plain[2], plain[2]]
    odd = [None, "", "", " \t\n", "One", "two words", "É ß Σας   名前 😀 x", "a\x00b c", "x" * 5000, line(30_000)]
    licenses = [f"{line(9)} Released under the MIT License, or CC-BY. mit license; {line(4)}", "Apache License"]
    return plain + near + odd + licenses


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids and sources, a row without an id, a repeated row, and columns named as in operators."""
    rows = [(i, [None, "a", "a", "a", "b"][i % 5], x, "s", 1, 2, "w") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "b", texts[4], None, None, None, None)], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
