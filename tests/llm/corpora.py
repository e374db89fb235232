"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id key _key _edits _ends _range digest node size row count token queue a.b".split()
)
FRAGMENTS = [
    *(
        "a",
        "e",
        "th",
        "ing",
        "The",
        "1",
        "0",
        "-",
        "=",
        ".",
        "'",
        "'s",
        "é",
        "中",
        "\U0001f600",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2581",
        "\ufffd",
        "\u0558",
    ),
    *("<s>", "<0x41>", "<|endoftext|>"),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and the `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(table(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def make_edge_case_texts(count: int) -> list[str]:
    """Generate texts from random runs of characters that tokenizers treat specially."""
    rng = random.Random(1)

    def random_run() -> str:
        return rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 2, 3, 17])

    return [
        "".join(random_run() for _ in range(rng.randrange(12))) for _ in range(count)
    ]


def reference_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return each node's ID, the minimum ID in its connected component, and its degree."""
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [
        (node, labels[node], sum(node in edge for edge in edges))
        for node in sorted(labels)
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
