"""Jobs over a folder of tables: each runs one corpus operator on its whole table.

Every job takes (spark, folder) and returns a DataFrame; the operators' modules say how they
work and what they return for odd rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.llm import (
    html_text,
    language_id,
    merkle,
    mixing,
    near_duplicates,
    packing,
    private_data,
    quality,
    spelling,
    topk,
    toxicity,
    warc,
    whitening,
)
from finguard.llm.common import read
from finguard.session import materialize, scratch_path


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of those of known format, and all spans."""
    found = private_data.find_private(read(spark, folder, "documents")).select("row.doc_id", "spans")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != private_data.OTHER)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, with their likeness."""
    return merkle.fingerprint(read(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources at target weights takes."""
    documents = read(spark, folder, "documents")
    return mixing.mix(documents, documents.count()).select("row.doc_id", "size", "source_size", "target", "taken", "finish")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return topk.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labels."""
    documents = read(spark, folder, "documents")
    return toxicity.rate_severity(documents, toxicity.train(documents, read(spark, folder, "labels")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return packing.pack(read(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and number of links."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fold."""
    documents = read(spark, folder, "documents")
    return quality.score(documents, quality.train(documents, read(spark, folder, "labels")))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the tags outside the held-out fold."""
    return language_id.identify(read(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read(spark, folder, "pages"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the leading components; ``deviation`` is null beyond 64 bits."""
    return whitening.whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the frequent word that it is a variant of."""
    return spelling.variants(read(spark, folder, "documents"))


def convert_archives(archives: DataFrame) -> DataFrame:
    """Every capture of page archives (path, content) after conversion to WARC files.

    The archives' HTTP headers name each page's number in ``X-Page-Id``. Of pages with equal
    payloads the one with the largest number keeps it, and the others refer to that page.
    """
    number = F.regexp_extract(F.col("http_header").cast("string"), r"X-Page-Id: ([0-9]+)", 1).try_cast("long")
    written = warc.convert(archives, scratch_path(archives.sparkSession, "warc"), latest=number)
    found = materialize(written.where("type != 'warcinfo'").select(
        number.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "record_id", "refers_to"))
    kept = found.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("kept"))
    return found.join(kept, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("kept").alias("refers_to"))
