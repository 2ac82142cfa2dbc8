"""Small synthetic text corpora for the tests."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """doc row group size words tokens spans gone lines draw origin epochs host kept score
    fingerprint start line_no digest label _possible _slot""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul 日本語 😀😀 naïve\u00a0space \x00 nul\x1f\x85 end",
    "a" * 700,
    "ab " * 300,
    "--- ... !!! | | #",
]


class TextGenerator:
    """Generates synthetic text from random syllables."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def words(self, count: int) -> list[str]:
        syllables = "ka lo mi ne su ta ré vo ül ping dra ost".split()
        return [
            "".join(self.random.choices(syllables, k=self.random.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, edits: int) -> str:
        """Return ``text`` after ``edits`` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(edits):
            position = self.random.randrange(len(words))
            num_deleted, num_inserted = self.random.choice([(1, 1), (0, 1), (1, 0)])
            words[position : position + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def generate_mixed_texts(seed: int, long_words: int = 20_000) -> list[str | None]:
    """Return shuffled unique, duplicate, near-duplicate and edge-case texts and a very long one."""
    generator = TextGenerator(seed)
    footers = [generator.text(count) for count in (3, 12, 70)]
    originals = [
        "\n".join(generator.text(generator.random.randint(2, 120)) for _ in range(3))
        for _ in range(30)
    ]
    texts = [f"{text}\n{generator.random.choice(footers)}" for text in originals[:15]]
    texts += originals[15:] + originals[20:24] * 2 + [originals[25].upper()]
    texts += [
        generator.edited(originals[26], generator.random.randint(1, 5))
        for _ in range(25)
    ]
    texts += [
        f"{generator.text(long_words)}\n{footers[2]}\n{footers[2]}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    generator.random.shuffle(texts)
    return texts


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (id, text[, source]) rows plus conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs_df = create_df(
        spark, "doc_id long, text string, source string", padded_rows
    ).repartition(3)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect SQL expressions into a dict keyed by ``doc_id``, as tuples if there are several."""
    rows = df.selectExpr("doc_id", *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
