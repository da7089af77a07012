"""Corpus preparation: from raw documents to packed token sequences.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is written as
Parquet and read back as the next stage's documents. All but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.llm import language_id, mixing, near_duplicates, packing, private_data
from finguard.session import materialize


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    Without labelled documents to learn from no language is known, and only those are dropped.
    """
    network = language_id.train(documents)
    if not network.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    label = language_id.language_of(network)
    told = documents.select(F.struct(*documents.columns).alias("row"), label("text").alias("told"))
    return told.where(F.col("told.lang") != language_id.UNDETERMINED).select("row.*")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Rows are told apart by where they are read from: ids may repeat or be missing.
    """
    rows = near_duplicates.placed(documents)
    # Texts without words are in no group, and each is one by itself.
    groups = near_duplicates.groups_of(rows).select(
        "group", F.when(F.col("group").isNull(), F.col("place")).alias("alone"), "doc_id", "place")
    first = groups.groupBy("group", "alone").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("first"))
    return rows.join(first.select("first.place"), "place", "left_semi").select("row.*")


def _measured(documents: DataFrame) -> DataFrame:
    """The documents with ``n_chars``, if they have it, as long as their changed texts are."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def redact_private_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = private_data.find_private(documents, keep=documents.columns)
    row = F.col("row").withField("text", private_data.redacted("row.text", "spans"))
    return _measured(found.select(row.alias("row")).select("row.*"))


def mix_by_source(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target; documents that are read twice become two rows.

    The one document of a source at which its target is reached is cut after the words still
    due, with one space between them.
    """
    mixed = mixing.mix(documents, documents.count(), keep=documents.columns)
    read = mixed.select("row", "size", F.explode("readings").alias("words")).where("words > 0")
    words = F.split(F.btrim("row.text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    due = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), " "))
    row = F.col("row").withField("text", F.coalesce(due, "row.text"))
    return _measured(read.select(row.alias("row")).select("row.*"))


def pack_into_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    return packing.pack(documents)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("private data redaction", redact_private_data),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next reads it."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, folder))
    return STAGES[-1][1](spark, documents, folder)
