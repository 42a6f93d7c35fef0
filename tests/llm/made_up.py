"""Prose made up for the tests."""

import random

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu kra ste plo".split()


def prose(rng: random.Random, words: int, line_words: int = 12) -> str:
    """Random words in sentences, a line for every ``line_words`` words."""
    made = ["".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3)))) for _ in range(words)]
    lines = [made[i : i + line_words] for i in range(0, words, line_words)]
    return "\n".join(" ".join(x).capitalize() + "." for x in lines)


def edited(rng: random.Random, text: str, changes: int) -> str:
    """The text with some words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed" + str(rng.randrange(1000))
    return " ".join(words)
