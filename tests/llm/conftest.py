import pytest

# Texts made up for the tests: nulls, blanks, repeats, near-copies and a very long one.
LONG = " ".join(f"w{i % 977}x{i % 131}" for i in range(30_000))
ODD_ROWS = [
    (1, "One  two\tthree four five six", "b"),
    (2, "One two three four five six", "a"),
    (2, "One two three four five six", "a"),
    (None, "One two three four five six", None),
    (3, None, "a"),
    (4, "", None),
    (5, " \n ", "c"),
    (6, LONG, "a"),
    (7, LONG + " end", "b"),
    (8, "Éa öb 12 <|endoftext|> It's 東京 🙂\x1c\x85!", "c"),
    (9, "short", "c"),
]
# ``text``-like helper names that the operators could trip over.
COLUMNS = "doc_id long, text string, source string, fingerprint string, root int, key int, n int, start int"


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame([(*row, "f", 1, 2, 3, 4) for row in ODD_ROWS], COLUMNS)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
