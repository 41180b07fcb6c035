"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. All but the last preserve their input columns, regardless of name. Null text is treated
as empty, and text is evaluated without truncation. Duplicate rows are removed during exact deduplication, ties are
broken by `doc_id`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.llm import recipe
from meterline.llm.exact_dedup import drop_exact_duplicates
from meterline.llm.mixing import Mixture, mix
from meterline.llm.near_dedup import drop_near_duplicates
from meterline.llm.packing import pack_documents
from meterline.llm.quality import drop_low_quality
from meterline.llm.tables import read_corpus_table
from meterline.scratch import materialize

# Upsampling would reintroduce duplicates, so overrepresented languages are downsampled instead,
# and only as much as the target weights require.
MIXTURE = Mixture(recipe.LANGUAGE_WEIGHTS, size=None, max_rate=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels`."""
    return drop_low_quality(docs, recipe.fit_quality_classifier(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the largest `doc_id`."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` of each cluster of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each language reaches its target share of tokens."""
    return mix(docs, recipe.fit_language_classifier(docs), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs, recipe.tokenizer_file())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_languages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
