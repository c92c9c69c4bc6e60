"""Prepares a training corpus from ``documents``, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a DataFrame; ``run`` writes it to the shared folder
and reads it again for the next one, so that a lost executor never costs more
than the stage at hand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.llm import jobs, kernel_quality, linked_credentials, order_minhash, poisson_mix, shared_prefix_bpe
from hirefunnel.sources.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on ``labels``, takes for bad text."""
    return kernel_quality.keep_good(docs, jobs.table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return order_minhash.keep_one_per_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in every text."""
    masked = linked_credentials.redact_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources get a larger share."""
    return poisson_mix.mix_sources(docs, poisson_mix.smoothed_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids."""
    return shared_prefix_bpe.encode_documents(docs, shared_prefix_bpe.load_tokenizer(jobs.vocabulary_path()))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder/documents.parquet``."""
    docs, results = jobs.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
