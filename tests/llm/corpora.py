"""Small synthetic text corpora for tests."""

import random
import re

from tests.helpers import table

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "document",
    "spans",
    "words",
    "fingerprint",
    "score",
    "kept",
    "length",
    "order",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two words ",
    "İSTANBUL ΣΟΦΟΣ ẞ K 😀 é no break　wide\x1c\x85 \x00 end.",
    "line.\r\nline.\r\n\n\nline.\r\n",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "nu",
        "pé",
        "ra",
        "si",
        "tu",
        "vo",
        "wen",
        "xi",
        "zor",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 12 == 11 or i == num_words - 1)
        for i, word in enumerate(words)
    )


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` pairs or auto-numbered texts, and add ``CONFLICTING_COLUMNS``."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    extra_ddl = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    df = table(
        spark,
        f"doc_id bigint, text string, {extra_ddl}",
        [(*pair, *CONFLICTING_COLUMNS) for pair in pairs],
    )
    return df.repartition(num_partitions)


def collect_by_id(result, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple of values if several columns are given."""
    rows = result.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_jvm_only_plan(result) -> None:
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
