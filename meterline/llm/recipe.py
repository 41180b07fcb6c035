"""Production settings for the corpus jobs, shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from meterline.llm.quality import fit_quality_model
from meterline.llm.segmentation import fit_unigrams, load_ranked_words
from meterline.llm.subword_classifier import SubwordClassifier, fit_classifier
from meterline.llm.tables import read_corpus_table
from meterline.llm.url_filter import ALLOW, BLOCK, Rule, host_and_path

TOKENIZER = "word_bpe_49k.json"

# Target token shares, using languages as the mixture domains. The weights favour lower-resource languages.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def host_unigrams(pages: DataFrame) -> DataFrame:
    """Fit unigrams for hostname segmentation from all URL paths and the tokenizer vocabulary."""
    return fit_unigrams(
        pages.select(host_and_path("url")[1].alias("text")),
        load_ranked_words(tokenizer_file()),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents whose quality labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> SubwordClassifier:
    """Train a quality model on the `labels` table in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def fit_language_classifier(docs: DataFrame) -> SubwordClassifier:
    """Train a language classifier on the `lang` tags, which may be missing, wrong or incomplete for multilingual text."""
    return fit_classifier(docs, docs.select("doc_id", col("lang").alias("label")))
