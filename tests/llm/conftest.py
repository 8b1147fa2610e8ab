from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def near_copies() -> list[tuple[int, str | None]]:
    """Made-up documents: groups of copies with a few changed words, cut ends, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "long" * 3000]
    for size, copies in ((3, 4), (8, 5), (40, 30), (120, 40), (60, 1), (90, 2)):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(copies):
            w = list(base)
            for _ in range(rng.randrange(5)):
                w[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(w[:max(1, int(size * rng.choice([1, 1, 0.9, 0.75])))]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)
