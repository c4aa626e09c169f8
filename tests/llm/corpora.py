"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "ÉCOLE école ΟΔΟΣ İstanbul straße é ́x ſ K",
    "no\xa0break em\x1cfile\x85next line \x00nul",
    "🦜 日本語のテキストには空白がありません \U0010ffff �",
    "<|endoftext|> <s> </s> <unk> <0x41> a▁b ▁ it's 12,345.6",
    "# * $ % & | < > 123 !!!",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a" * 300 + " " * 70 + "ab" * 90,
]


def random_text(num_words: int, seed: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate text of random words in which repeated trigrams are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return make_docs_df(spark, list(enumerate(texts)), num_partitions)


def make_docs_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id bigint, text string", num_partitions)


def table(
    spark: SparkSession, rows: list[tuple], schema: str, num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with the given schema and number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), schema
    )


def add_extra_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns that each contain their own name, plus one whose name needs quoting."""
    return docs_df.withColumns({name: lit(name) for name in (*names, "odd.name")})


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
