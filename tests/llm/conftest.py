"""Documents with the oddities that corpora have, built for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, key string, rank int, row int, part string"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: shared passages, near copies, repeated rows, nulls, spaces, one very long text."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghilmnoprstuvé", k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage, other = prose(90), prose(70)
    base = prose(300)
    near = base.split()
    near[40], near[200] = "changed", "words"
    many = [base, " ".join(near), base, passage, f"{prose(30)} {passage} {prose(20)}", f"{prose(5)}\n{passage}\t{other}",
            f"{other} {prose(60)} {other}", prose(20_000), "ab" * 700, "ab " * 500, "", None, " ", "\n \t", "one", "one two",
            "a  b <|endoftext|> c\0d", "ends here \n", "　wide\xa0spaces", "日本語 🎉 ñandú ﬁ", "x" * 3000, prose(12)]
    return many + [prose(draw.randint(1, 400)) for _ in range(30)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with a null id, a repeated row, and columns named like the operators' own."""
    rows = [(i if i != 5 else None, t, [None, "en", "?", "EN"][i % 4], "k", 1, 2, "p") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[20]], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
