"""From raw documents to training tokens: five stages, each written to the shared folder before the next one starts.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.language import learn_and_identify
from tableforge.llm.lines import remove_repeated_lines
from tableforge.llm.mixing import mix_by_topic
from tableforge.llm.near_duplicates import near_duplicates
from tableforge.llm.staging import staged
from tableforge.llm.tokens import encode, read_model
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table


BATCH_BYTES = 4 * 1024 * 1024


def in_short_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hand texts to Python in batches of bounded size: ten thousand long texts at once fill an executor's memory."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, folder)
    return run_stage


@in_short_batches
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the classifier rejects; fill a missing language with the predicted one."""
    found = learn_and_identify(docs).where("NOT rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@in_short_batches
def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete repeated runs of lines; a document of which nothing else is left goes."""
    cut = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@in_short_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = staged(near_duplicates(docs).where("NOT kept").select("doc_id"), "copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


@in_short_batches
def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics approach their target shares of tokens."""
    return mix_by_topic(docs).where("sampled").select(*docs.columns)


@in_short_batches
def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text and check that the tokens decode to it."""
    return encode(docs, read_model(), check=True)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("mixture", target_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
