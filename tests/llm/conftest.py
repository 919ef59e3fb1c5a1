"""Shared fixtures, including edge-case rows that every corpus operator must handle."""

import os
import random

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Return a text factory, e.g. ``prose(200, seed=1)`` generates 200 synthetic words."""

    def generate_text(count: int, seed: int = 0) -> str:
        rng = random.Random(seed)
        syllables = [a + b for a in "bdgklmnprstv" for b in "aeiou"]
        return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(count))

    return generate_text


@pytest.fixture(scope="session")
def odd_docs(table, prose):
    """Return a factory for edge-case documents.

    ``odd_docs(text)`` includes null and empty texts, plus ``text`` with null and duplicate IDs, in
    duplicate rows and at the end of a very long document. Extra columns test for name collisions.
    """
    colliding_cols = "key row hash start tokens width _salt score ids `a.b`".split()
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in colliding_cols)]
    )

    def make_docs(text: str):
        rows = [
            (1, None),
            (2, ""),
            (None, text),
            (3, text),
            (3, text),
            (3, prose(40, seed=7)),
        ]
        rows.append((4, f"{prose(150_000, seed=8)} {text}"))
        return table(schema, *[(*row, *["own"] * len(colliding_cols)) for row in rows])

    return make_docs
