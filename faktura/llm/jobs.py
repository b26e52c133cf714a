"""Corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.llm import (
    licences, mixing, near_duplicates, packing, quality, sharding, token_files, toxicity, vector_duplicates,
)
from faktura.operators.ordered import ensure_checkpoint_dir
from faktura.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; every machine
    needs the folder at the same place."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, and the decision at 0.5."""
    documents = read(spark, tables_dir, "documents")
    return quality.quality_scores(documents, quality.fit(documents, read(spark, tables_dir, "labels")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, and the decision at 0.7."""
    documents = read(spark, tables_dir, "documents")
    return toxicity.toxicity_scores(documents, toxicity.fit(documents, read(spark, tables_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal or near equal texts that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources, weighted 5, 2, 1 in turn, takes each document."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document among 40 shards; the id decides."""
    return sharding.shard_documents(read(spark, tables_dir, "documents")).withColumn("law", F.lit("key"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return packing.packed_documents(read(spark, tables_dir, "documents"), vocabulary_file())


def near_equal_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    return vector_duplicates.near_equal_vectors(read(spark, tables_dir, "embeddings"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that states a licence, with the licence family."""
    documents = read(spark, tables_dir, "documents")
    return licences.licence_notices(documents, licences.fit(documents))


def keyed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to new files below the checkpoint
    folder, and read every document back by its id."""
    documents = read(spark, tables_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4()}"
    token_files.write_token_files(documents, vocabulary_file(), folder)
    return token_files.read_documents(documents, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
