import random

import pytest

from forumtone.llm.queries import import_in_workers


@pytest.fixture(autouse=True)
def workers(spark):
    import_in_workers(spark)


@pytest.fixture(scope="session")
def made_up_texts() -> list:
    """Texts made up for tests: copies, shared passages, odd white space, null, empty and one-word texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß漢", k=draw.randint(1, 7))) for _ in range(300)] + ["The", "the,", "und", "###"]
    passage = " ".join(draw.choices(words, k=80))
    texts = [None, "", " ", "one", "<|endoftext|> a<|endoftext|>", "a  b \n\n c  d e \t", "x" * 400, "ab" * 300]
    for i in range(40):
        body = draw.choices(words, k=draw.randint(1, 160))
        if i % 3 == 0:
            body.insert(draw.randint(0, len(body)), passage)
        texts.append(draw.choice([" ", "\n", "  "]).join(body))
    return texts + texts[8:14] + [texts[10] + " end"]
