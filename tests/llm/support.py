"""Synthetic text generators and naive reference implementations of the operators under test."""

import random
import re
from collections.abc import Iterable

from lapwright.sources.literal import create_literal_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = [
        name.strip("`")
        for name in re.findall(r"(?:^|, )(\w+|`[^`]+`) ", re.sub(r"<.*?>+", "", schema))
    ]
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences containing accented characters and a few stop words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fu",
        "ga",
        "hin",
        "io",
        "ka",
        "lü",
        "mo",
        "ne",
        "or",
        "pa",
        "ris",
    ]
    words = (
        (
            rng.choice(["the", "of", "a"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words in the text."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def connected_components(
    nodes: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in links:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_duplicate_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows that occur earlier in the corpus."""
    seen, result = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] not in seen:
                seen.add(data[start : start + window_size])
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + window_size)
            else:
                spans.append((start, start + window_size))
        result.append(spans)
    return result


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)
