"""Topic modelling: cluster sessions by the words in their user messages."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    countDistinct,
    explode,
    get,
    greatest,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from meterline.conversations.messages import explode_messages
from meterline.conversations.stitching import stitch_conversations
from meterline.functions import json_text
from meterline.functions.arithmetic import percent, totals
from meterline.functions.labels import UNKNOWN
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sources.call_lines import SESSION_KEY

NO_TOPIC = -1

WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}]+"
# With one centroid per topic, k-means tends to split one topic and merge two others. Over-cluster with this many
# centroids per topic instead, then merge the closest clusters.
CENTRES_PER_TOPIC = 4


@dataclass(frozen=True)
class VocabularyConfig:
    """Document frequency thresholds and feature hashing settings.

    Words in fewer than `min_sessions` sessions are too rare to link sessions, and words in more than `max_share` of
    them are too common to distinguish topics; use 1 and 1.0 to keep every word. Words are hashed into `features`
    buckets, which determines the centroid dimension. Increase it for a large vocabulary.
    """

    features: int = 1 << 14
    min_sessions: int = 2
    max_share: float = 0.4


def session_topics(
    histories: DataFrame,
    calls: DataFrame,
    num_topics: int = 10,
    num_keywords: int = 8,
    vocab_config: VocabularyConfig = VocabularyConfig(),
) -> DataFrame:
    """Return one row per topic with its top `keywords`, session and user counts, and cost.

    `histories` contains the `calls` with their `messages`. Calls without a session ID are stitched into conversations
    by message history. Sessions with no in-vocabulary words get topic -1, so the totals cover all calls.
    """
    conversation_lookup = materialize(
        stitch_conversations(histories).select(
            _hash_key("call", "blob_path", "line_no").alias("session"),
            _hash_key("call", "root_blob_path", "root_line_no").alias("conversation"),
        )
    )
    words_df = materialize(session_words(histories, conversation_lookup, vocab_config))
    assignments_df = assign_topics(words_df, num_topics, vocab_config.features)
    usage_df = calls.groupBy(_session_or_call_key(), "user_id").agg(
        count("*").alias("requests"), *totals("cost_usd")
    )
    share_pct = percent(col("cost_usd"), F.sum("cost_usd").over(Window.partitionBy()))
    return (
        salted_lookup_join(
            materialize(_rekey_by_conversation(usage_df, conversation_lookup)),
            assignments_df,
            ["session"],
        )
        .fillna({"topic": NO_TOPIC})
        .groupBy("topic")
        .agg(
            countDistinct("session").alias("sessions"),
            countDistinct("user_id").alias("users"),
            *totals("requests", "cost_usd"),
        )
        .join(
            _top_keywords(
                salted_lookup_join(words_df, assignments_df, ["session"], "inner"),
                num_keywords,
            ),
            "topic",
            "left",
        )
        .fillna({"keywords": ""})
        .select(
            "topic",
            "keywords",
            "sessions",
            "users",
            "requests",
            "cost_usd",
            share_pct.alias("cost_share_pct"),
        )
    )


def session_words(
    histories: DataFrame, conversation_lookup: DataFrame, vocab_config: VocabularyConfig
) -> DataFrame:
    """Return the distinct in-vocabulary words in each session's user messages, with document frequency `word_sessions`."""
    message = col("message")
    user_messages_df = (
        explode_messages(histories, whole=True)
        .filter(message["role"] == "user")
        .select(_session_or_call_key(), message["content"].alias("content"))
        .distinct()
    )
    rekeyed_df = _rekey_by_conversation(
        user_messages_df, conversation_lookup
    ).distinct()
    words_df = materialize(
        rekeyed_df.select(
            "session", explode(_extract_words(col("content"))).alias("word")
        ).distinct()
    )
    session_count = words_df.agg(countDistinct("session")).scalar()
    doc_freq_df = words_df.groupBy("word").agg(count("*").alias("word_sessions"))
    max_doc_freq = greatest(
        session_count * vocab_config.max_share, lit(vocab_config.min_sessions)
    )
    vocab_df = doc_freq_df.filter(
        col("word_sessions").between(vocab_config.min_sessions, max_doc_freq)
    )
    return salted_lookup_join(words_df, vocab_df, ["word"], "inner")


def assign_topics(
    words_df: DataFrame, num_topics: int, num_features: int, seed: int = 0
) -> DataFrame:
    """Assign a `topic` to each session from `session_words` using k-means on L2-normalized TF-IDF vectors."""
    hash_bucket = pmod(xxhash64("word"), num_features).cast("string")
    documents_df = materialize(
        words_df.groupBy("session").agg(collect_set(hash_bucket).alias("words"))
    )
    if documents_df.isEmpty():
        return documents_df.select("session", lit(NO_TOPIC).alias("topic"))
    stages = [
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=num_features),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(
            k=num_topics * CENTRES_PER_TOPIC,
            seed=seed,
            solver="row",
            predictionCol="centre",
        ),
    ]
    model = Pipeline(stages=stages).fit(documents_df)
    centroids = np.array(model.stages[-1].clusterCenters())
    cluster_to_topic = _merge_centres(
        centroids, model.stages[-1].summary.clusterSizes[: len(centroids)], num_topics
    )
    return materialize(
        model.transform(documents_df).select(
            "session", get(lit(cluster_to_topic), "centre").alias("topic")
        )
    )


def _hash_key(namespace: str, *columns: str) -> Column:
    return unhex(md5(concat_ws(":", lit(namespace), *columns)))


def _session_or_call_key() -> Column:
    """Return a hashed session key, falling back to a per-call key when the session ID is unknown."""
    has_session_id = col("session_id") != UNKNOWN
    return (
        when(has_session_id, _hash_key("id", *SESSION_KEY))
        .otherwise(_hash_key("call", "blob_path", "line_no"))
        .alias("session")
    )


def _rekey_by_conversation(df: DataFrame, conversation_lookup: DataFrame) -> DataFrame:
    """Replace the per-call key with the conversation key for calls without a session ID."""
    joined_df = salted_lookup_join(df, conversation_lookup, ["session"])
    return joined_df.withColumn("session", coalesce("conversation", "session")).drop(
        "conversation"
    )


def _merge_centres(
    centroids: np.ndarray, cluster_sizes: list[int], num_topics: int
) -> list[int]:
    """Merge clusters agglomeratively and return each centroid's topic ID, numbering topics by descending size.

    Each step merges the pair with the smallest loss in total cosine similarity.
    """
    cluster_sums = centroids * np.array(cluster_sizes)[:, None]
    groups = [[index] for index in range(len(centroids))]
    while len(groups) > num_topics:
        dot_products = cluster_sums @ cluster_sums.T
        sq_norms = np.diag(dot_products)
        loss = np.add.outer(sq_norms**0.5, sq_norms**0.5) - np.sqrt(
            np.add.outer(sq_norms, sq_norms) + 2 * dot_products
        )
        np.fill_diagonal(loss, np.inf)
        target_index, source_index = sorted(np.unravel_index(loss.argmin(), loss.shape))
        cluster_sums[target_index] += cluster_sums[source_index]
        cluster_sums = np.delete(cluster_sums, source_index, axis=0)
        groups[target_index] += groups.pop(source_index)
    groups.sort(key=lambda group: -sum(cluster_sizes[index] for index in group))
    cluster_to_topic = {
        index: topic for topic, group in enumerate(groups) for index in group
    }
    return [cluster_to_topic[index] for index in range(len(centroids))]


def _extract_words(content: Column) -> Column:
    """Tokenize a message's full content (a string or a list of text blocks) into distinct lowercase words."""
    blocks = json_text.parse_objects(
        json_text.parse(content, "array<string>"), "text string"
    )
    text = when(json_text.is_array(content), array_join(blocks["text"], " ")).otherwise(
        content
    )
    return array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))


def _top_keywords(topic_words_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` keywords per topic, scored by their frequency in and exclusivity to that topic."""
    score = col("count") * col("count") / col("word_sessions")
    return (
        topic_words_df.groupBy("topic", "word", "word_sessions")
        .agg(count("*").cast("double").alias("count"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("topic").orderBy(score.desc(), "word")
            ),
        )
        .filter(col("place") <= limit)
        .groupBy("topic")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], " "
            ).alias("keywords")
        )
    )
