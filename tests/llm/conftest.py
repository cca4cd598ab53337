from __future__ import annotations

import os

import pytest

# Texts made up for these tests: copies, near copies, shared passages and odd rows.
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti") for b in ("ban", "cor", "del", "fin", "gam", "hur")]


def made_text(seed: int, words: int) -> str:
    """A repeatable text without long repeats of its own or of other seeds."""
    state, result = seed * 7919 + 13, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        result.append(WORDS[(state >> 8) % len(WORDS)])
    return " ".join(result)


@pytest.fixture(scope="session")
def make_text():
    return made_text


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = made_text(1, 120), made_text(2, 30)
    near = base.split()
    near[60] = "changed"
    return [
        (3, base), (5, base), (7, " ".join(near)), (8, f"{made_text(3, 40)} {passage} {made_text(4, 20)}"),
        (9, f"{passage} {made_text(5, 50)}"), (10, ""), (11, None), (12, "one two"), (13, "one two"),
        (14, "Ünïcode  漢字 \U0001f600 \n\n  indented\ttext, it's 'll fine. " * 8), (15, made_text(6, 6000)), (16, "   "),
        (17, "x" * 3000), (None, made_text(7, 20)), (18, f"{made_text(8, 30)} {passage} {made_text(9, 30)}"),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Documents with columns whose names operators use themselves."""
    rows = [(i, t, f"s{n % 3}" if n % 5 else None, "x", n, len(t or "")) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, n_bytes int, n_chars long").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
