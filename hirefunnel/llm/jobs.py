"""Runnable text jobs: ``job(spark, folder)`` reads ``folder/<table>.parquet`` and returns a DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.llm import compression_language, host_rules, importance_resampling, kernel_quality, linked_credentials
from hirefunnel.llm import order_minhash, phrase_mining, poisson_mix, shared_prefix_bpe, toxicity, vector_blocks, web_archive
from hirefunnel.llm import word_pieces
from hirefunnel.sources.session import new_run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str = BYTE_VOCABULARY) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether its own rules and its source's record keep it."""
    return host_rules.apply_host_rules(table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    vectors = table(spark, folder, "embeddings")
    return vector_blocks.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the secrets in its text, with weak candidates only where their other parts are near."""
    return linked_credentials.credential_summary(table(spark, folder, "documents"))


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of words and of greedy word-piece tokens."""
    return word_pieces.count_tokens(table(spark, folder, "documents"), *word_pieces.load_pieces(vocabulary_path()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the learned chance that it is good text, with a third of the labels held out."""
    return kernel_quality.score_held_out(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest document id of its class of near copies."""
    return order_minhash.duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by compression, learned from three quarters of the labelled documents."""
    return compression_language.identify_held_out(table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold, a row per record."""
    return web_archive.read_archive(spark, web_archive.write_archive(table(spark, folder, "pages"), new_run_dir(spark, "web-archive")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number and digest of its byte-pair tokens, and the digest of the text they decode to."""
    tokenizer = shared_prefix_bpe.load_tokenizer(vocabulary_path())
    return shared_prefix_bpe.encode_documents(table(spark, folder, "documents"), tokenizer, with_ids=False).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled mix of the documents' sources in which small sources are repeated and large ones thinned."""
    docs = table(spark, folder, "documents")
    return poisson_mix.mix_sources(docs, poisson_mix.smoothed_weights(docs))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words keep company most."""
    return phrase_mining.mine_phrases(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the learned chance that it is toxic, with a fifth of the labels held out."""
    return toxicity.score_held_out(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight toward the ``benchmark`` texts and, for the drawn twentieth, its rank."""
    return importance_resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
