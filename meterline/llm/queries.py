"""Predefined `(spark, data_dir)` queries over the corpus tables, with equivalent SQL where available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, lower

from meterline.llm import recipe
from meterline.llm.exact_dedup import mark_exact_duplicates
from meterline.llm.html_extraction import extract_main_text
from meterline.llm.minhash import MinHash
from meterline.llm.mixing import Mixture, plan_mixture
from meterline.llm.near_dedup import mark_near_duplicates
from meterline.llm.packing import split_into_pieces, assign_to_sequences
from meterline.llm.quality import score_quality
from meterline.llm.tables import read_corpus_table
from meterline.llm.vector_codes import compress_vectors, with_group_error


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, recipe.tokenizer_file())
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        docs.count(),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, recipe.fit_quality_classifier(docs, data_dir))
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among those with identical text."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    return mark_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate to reach the target language weights while preserving corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mixture(
        docs, recipe.fit_language_classifier(docs), Mixture(recipe.LANGUAGE_WEIGHTS)
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error and the aggregate error for its label."""
    codes, codebooks = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    return with_group_error(codes, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
