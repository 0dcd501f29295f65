"""The corpus jobs: each reads the tables in a folder and returns one report.

The operators return texts, spans and ids; these jobs apply them to whole
tables with production settings and turn bulky results into digests that can
be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    embeddings,
    licences,
    neighbours,
    packing,
    personal_data,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from orderlens.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in 1024-token sequences."""
    pieces = packing.pack(_table(spark, root, "documents"), _tokenizer(), window=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files, read them back and report each document's place and checksum."""
    files = token_files.write_token_files(_table(spark, root, "documents"), run_dir(spark, "sequences"),
                                          _tokenizer(), length=1024, end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document, linked at four or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=4, bits=4)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and identifiers in every document, and how much they restrict reuse."""
    return licences.find_licences(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, as they are or with other values."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen a fixed quarter of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _table(spark, root, "documents")
    model = toxicity.fit(documents, _table(spark, root, "labels").where(~held_out))
    return model.score(documents).select("doc_id", held_out.alias("held_out"), "score",
                                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a checksum of those with a strict format."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    strict = F.filter("spans", lambda s: s["kind"].isin(*personal_data.STRICT))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *(number(k) for k in personal_data.STRICT),
                        F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier ones already hold, and a checksum of what is left."""
    return repeats.without_repeats(_table(spark, root, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, at a cosine of 0.98 or more within its label."""
    return embeddings.near_vectors(_table(spark, root, "embeddings"), least=0.98)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)
