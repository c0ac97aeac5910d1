"""Small synthetic test corpora and pure Python reference implementations."""

import random
import re

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ("th", "er", "on", "ing", "ea", "wh", "st", "ly", "ha", "nd"),
    "bb": ("sch", "ung", "ei", "ß", "keit", "pf", "ü", "zu", "ge", "ach"),
    "cc": ("é", "eau", "oi", "ç", "que", "ier", "è", "aux", "vi", "ou"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !!",
    "one",
    "ONE",
    "É é x \x00 \x1c \x85 😀 <|endoftext|> it's é",
    "same line\n\nsame line\n \n \nsame line\r\n",
    "x" * 20_000,
    "again and " * 15_000,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "size score kept row key node block copies place identity part fingerprint a.b".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, with occasional periods and newlines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ". ", ".\n"), (30, 2, 1))[0] for word in words
    ).strip()


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in reference_words(text)]


def with_conflicting_columns(df):
    """Add columns with conflicting names, which operators must tolerate and never read."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a three-partition documents DataFrame from tuples or texts (ID = list index)."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        table(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS)
    )


def table(spark, rows, schema: str):
    return spark.createDataFrame(rows, schema).coalesce(3)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each node's connected component. Nodes index ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
