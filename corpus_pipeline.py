"""From raw documents to token ids for training, in five steps.

Bad texts go, then exact copies, then near copies; the languages are brought to
their wanted shares, and what is left is encoded. Each step reads the Parquet
files that the one before it wrote, so a run can be followed and repeated from
any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from streamfold.llm import exact, jaccard, mixing, quality, tokens
from streamfold.llm.training import fold
from streamfold.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from two thirds of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def _with_row_numbers(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells every row apart, and the column's name.

    A row of a Parquet file is known by its file and its place there, which stay the
    same however files are split for reading. Other rows are stored first.
    """
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name += "_"
    file = f"{name}_file"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(name))
    except AnalysisException:
        folder = new_run_dir(spark, "numbered")
        docs.write.parquet(folder)
        return _with_row_numbers(spark, spark.read.parquet(folder))
    first_row = f"{name}_first"
    order = F.row_number().over(Window.orderBy(file)).cast("long")
    files = placed.select(file).distinct().select(file, F.shiftleft(order, 40).alias(first_row))
    # One row for each file, so the broadcast side stays small.
    return placed.join(F.broadcast(files), file).select(*docs.columns, (F.col(first_row) + F.col(name)).alias(name)), name


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space, the longest as written.

    Null counts as an empty text, and one of all empty ones stays.
    """
    numbered, row = _with_row_numbers(spark, docs)
    groups = exact.exact_groups(numbered.select("doc_id", "text", F.col(row).alias("row")))
    copies = groups.where(~F.col("kept")).select(F.col("row").alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words, null ones too, all stay."""
    numbered, row = _with_row_numbers(spark, docs)
    groups = jaccard.similar_texts(numbered.select(F.col(row).alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix uses them: some not at all, some more than once.

    A null text has no tokens and is used as often as its language calls for.
    """
    numbered, row = _with_row_numbers(spark, docs)
    texts = numbered.select(F.col(row).alias("doc_id"), "text", "lang")
    mixed = mixing.mix(texts, mixing.fit_domains(texts, "lang"))
    uses = mixed.where("copies > 0").select(F.col("doc_id").alias(row), F.sequence(F.lit(1), "copies").alias("uses"))
    repeated = uses.select(row, F.explode("uses")).select(row)
    return numbered.join(repeated, row).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining text."""
    return tokens.encode_texts(docs, tokens.read_tokenizer(), keep_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents of ``data_dir`` and return the encoded ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
