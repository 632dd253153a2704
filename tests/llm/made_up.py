"""Synthetic text generators, DataFrame helpers and brute-force connected components."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ri no mi ka lo su ne wa ki ho ma".split(),
    "bb": "sch ung ber ein ach keit ver zu ö pf en ge".split(),
    "cc": "eau que ment é oi ier ç le on aux tre vi".split(),
}
# Mild insults used as placeholders for toxic vocabulary.
INSULTS = ("idiot", "loser", "stupid", "worthless", "trash")


def words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    """Generate ``n_words`` random words in the given language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(words(rng, n_words, lang))


def replace_random_words(rng: random.Random, text: str, n_words: int) -> str:
    """Replace ``n_words`` randomly chosen words in ``text`` with random tokens."""
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_words):
        tokens[i] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).repartition(partitions)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
