"""Small test corpora. All words, insults and addresses in them are synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü ña".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  ",
    "two words",
    "a\u00a0b \u00a0 c\u2003 d\u3000  e\x85 f\x1c g\x00",
    "It's 3.14, isn't it?  Yes...\r\n\r\n  <|endoftext|> x  <|endoftext|>y",
    "日本語のテキスト 😀😀 ÉTÉ été Straße Ελλάδα Привет",
    "x" * 5000,
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    count row rows listed words weight home tile bucket digest shingles component_id kept item
    item_id key base position length width score predicted label measured ids piece start offset
    rank host path rule verdict rejected url_key log_ratio payload original n_words n_tokens
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences. Different seeds rarely produce the same word sequences."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"zz{mark}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def read_sample_columns(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
