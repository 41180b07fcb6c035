"""Finding credentials in texts, with built-in functions only.

A generous pattern proposes candidates: private keys, long tokens, assigned values and passwords in URLs. Most of
those are digests, identifiers and placeholders. A random forest, trained on findings that people have labelled,
removes them by their length, their character transitions, how much of them a dictionary covers, the path of
their file and the words next to them. What such a word says about a candidate is learned from the same findings.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.llm.forest import RandomForest, fit_forest
from meterline.llm.frames import text_or_empty, uniform_draw
from meterline.scratch import materialize

CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]++|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        # The password of scheme://user:password@host.
        r"(?<=:)(?=[^\s/@:]{4,}+@)(?<=://[\w.%-]{0,64}:)[^\s/@:]++",
        # A quoted value after = or :, or a phrase there whose words are too short to be tokens themselves.
        r"(?<=[\"'])(?<=[=:] {0,2}.)(?:[^\s\"']{6,}+|(?:[^\s\"']{1,15}+ ++)++[^\s\"']{1,15}+)(?=[\"'])",
        # A token of at least 16 characters that has a digit, a change to upper case or a long run of it.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{20}))[\w+/.-]*[\w+/-](?:=++(?![\w\"']))?",
        # An unquoted value after = or :. After a colon, a plain word must end its line, or it is part of a sentence.
        r"(?<=[=:] ?)(?:(?<== ?)|(?=[A-Za-z-]*+(?:[\d!#$%&*+@^_]|[ \t\r]*+(?:\n|\z))))[^\s\"'=:,;]{6,}+",
    ]
)

# The forest sees this many characters on either side of a candidate.
CONTEXT_CHARS = 48
# No candidate is shorter than four characters, so no more than this many others lie within them.
_CONTEXT_CANDIDATES = CONTEXT_CHARS // 4

# For each place beside a candidate, odds are learned for this many of its commonest words that occur this often.
MAX_NEIGHBOUR_WORDS, MIN_NEIGHBOUR_USES = 300, 10
# In training, this share of an example's words count as unknown. The forest thus also learns what to do without them.
WORD_DROPOUT = 0.5

# Words that placeholders and identifiers are commonly made of.
DICTIONARY = """access account admin and api app auth bar base build cache change class client code config data
    database default demo dummy enter env error example fake false file foo for from get handler here host index
    insert item key list local main manager name new none not null object page pass password path placeholder
    private public put redacted release replace request response sample secret server service session set string
    test the this time todo token true type update user value version with word xxx your""".split()

# Patterns for what stands around a candidate, by the feature that they give.
PATH_PATTERNS = {
    "in_sample_file": r"test|spec|mock|fixture|example|sample|docs?/|readme|\.md$",
    "in_settings_file": r"\.env|config|settings|secret|credential|\.(?:ini|pem|properties|toml|ya?ml)$",
    "in_generated_file": r"lock|\.sum$|\.min\.|vendor/|node_modules/",
}
CREDENTIAL_WORD_PATTERN = (
    r"api.?key|auth|bearer|credential|key|pass(?:w(?:or)?d|phrase|\b)|pwd|secret|token"
)
BENIGN_WORD_PATTERN = r"checksum|commit|digest|etag|hash|\bid\b|_id|integrity|md5|public|revision|sha\d*\b|uuid|version"

# The formats that their issuers publish, by the kind of finding that they are.
KNOWN_FORMATS = {
    "private_key": r"^-----BEGIN",
    "cloud_access_key": r"^(?:AKIA|ASIA)[0-9A-Z]{16}$|^AIza[\w-]{35}$",
    "service_token": r"^(?:gh[opsur]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|hf_|npm_)[\w-]{16,}$",
    "web_token": r"^eyJ[\w-]+\.[\w-]+\.[\w-]+$",
}

_FINDING_COLUMNS = ["candidate", "path", "before", "after"]


class SecretModel(NamedTuple):
    """The `forest`, and by place and word the log-odds of a secret that its features are made of."""

    forest: RandomForest
    word_odds: dict[str, dict[str, float]]


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_votes: float = 0.5
) -> DataFrame:
    """The candidates that at least `min_votes` of the trees take for secrets, so a tied vote reports one.

    Returns `doc_id`, `start` (from 0) and `length` in code points, `kind`, `votes` and `secret_sha256`, but not the
    secret. Documents without any have no row; see `find_candidates` for the rest.
    """
    kind = coalesce(
        *[
            when(col("candidate").rlike(form), name)
            for name, form in KNOWN_FORMATS.items()
        ]
    )
    return (
        score_findings(find_candidates(docs), model)
        .filter(col("votes") >= min_votes)
        .select(
            "doc_id",
            "start",
            F.length("candidate").cast("bigint").alias("length"),
            coalesce(kind, lit("generic")).alias("kind"),
            "votes",
            sha2("candidate", 256).alias("secret_sha256"),
        )
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """From `doc_id`, `path` and `text`: each `candidate` with its `start` and the text `before` and `after` it.

    Null texts and paths count as empty. Repeated rows give their candidates once. Other columns are ignored. Only
    the candidates are shuffled, never the texts.
    """
    text = col("text")
    found = docs.filter(text.rlike(CANDIDATE_PATTERN)).select(
        "doc_id",
        text_or_empty("path").alias("path"),
        xxhash64(text).alias("version"),
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0).alias("candidates"),
        split(text, CANDIDATE_PATTERN).alias("gaps"),
    )
    # A context runs on over further candidates, such as the name that a value is assigned to.
    size, gaps = lit(CONTEXT_CHARS), col("gaps")
    ends = transform(
        "candidates",
        lambda candidate, number: right(concat(gaps[number], candidate), size),
    )
    starts = transform(
        "candidates",
        lambda candidate, number: left(concat(candidate, gaps[number + 1]), size),
    )
    found = found.withColumns({"ends": ends, "starts": starts})

    def in_context(candidate: Column, number: Column) -> Column:
        gap = gaps[number]
        earlier = least(number, lit(_CONTEXT_CANDIDATES))
        before = array_join(F.slice("ends", number - earlier + 1, earlier), "")
        after = array_join(F.slice("starts", number + 2, lit(_CONTEXT_CANDIDATES)), "")
        return struct(
            number.alias("number"),
            candidate.alias("candidate"),
            F.length(gap).alias("gap"),
            right(concat(before, gap), size).alias("before"),
            left(concat(gaps[number + 1], after), size).alias("after"),
        )

    document = ["doc_id", "path", "version"]
    candidates = found.select(
        *document, inline(transform("candidates", in_context))
    ).distinct()
    end = F.sum(col("gap") + F.length("candidate")).over(
        Window.partitionBy(*document).orderBy("number")
    )
    return candidates.select(
        "doc_id", (end - F.length("candidate")).alias("start"), *_FINDING_COLUMNS
    )


def fit_secret_forest(
    labelled: DataFrame, trees: int = 25, depth: int = 8, max_examples: int = 50_000
) -> SecretModel:
    """Learn `is_secret` from findings with a `candidate`, a `path` and the text `before` and `after`.

    The forest is fitted on at most `max_examples` distinct findings, chosen by a hash. Null labels are left out.
    Without any example nothing can be ruled out, and the forest confirms every candidate.
    """
    examples = materialize(
        labelled.select(*_FINDING_COLUMNS, col("is_secret").alias("label"))
        .dropna(subset="label")
        .distinct()
        .orderBy(uniform_draw(0, *_FINDING_COLUMNS, "label"))
        .limit(max_examples)
    )
    if examples.isEmpty():
        return SecretModel(RandomForest(("1",)), {})
    features = _build_features(word_odds := _fit_word_log_odds(examples), WORD_DROPOUT)
    forest = fit_forest(
        materialize(examples.withColumns(features)), list(features), trees, depth
    )
    return SecretModel(forest, word_odds)


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add the forest's `votes`. The features are stored first, or every split would compute its own again."""
    features = [
        feature.alias(name)
        for name, feature in _build_features(model.word_odds).items()
    ]
    measured = materialize(
        findings.drop("votes").select(struct("*").alias("row"), *features)
    )
    return measured.select("row.*", model.forest.votes().alias("votes"))


def _context_words() -> dict[str, Column]:
    """The lower-cased words of the name that a candidate follows, the last of these, and all words in its context."""

    def words(text: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0), lower
        )

    name = words(regexp_extract(text_or_empty("before"), r"([\w.-]+)\W{0,6}\z", 1))
    return {
        "name": name,
        "last": F.slice(name, -1, 1),
        "context": words(concat_ws(" ", "before", "after")),
    }


def _fit_word_log_odds(examples: DataFrame) -> dict[str, dict[str, float]]:
    def commonest(words: Column) -> dict[str, float]:
        uses = examples.select(
            explode(array_distinct(words)).alias("word"), "label"
        ).groupBy("word")
        counts = uses.agg(count("*").alias("uses"), count_if("label")).filter(
            col("uses") >= MIN_NEIGHBOUR_USES
        )
        rows = counts.orderBy(desc("uses"), "word").take(MAX_NEIGHBOUR_WORDS)
        return {
            word: math.log((secrets + 1) / (uses - secrets + 1)) - prior
            for word, uses, secrets in rows
        }

    prior = examples.agg(
        log((count_if("label") + 1) / (count_if(~col("label")) + 1))
    ).first()[0]
    return {place: commonest(words) for place, words in _context_words().items()}


def _context_features(
    word_odds: dict[str, dict[str, float]], dropout: float
) -> dict[str, Column]:
    """The most and the least suspicious word in each place. A word without odds says nothing."""
    features = {}
    for place, words in _context_words().items():
        known = from_json(
            lit(json.dumps(word_odds.get(place, {}))), "map<string, double>"
        )
        kept = F.filter(
            words, lambda word: uniform_draw(0, "candidate", word) >= dropout
        )
        odds = transform(kept, lambda word: try_element_at(known, word))
        features[f"greatest_{place}_odds"] = zeroifnull(array_max(odds))
        features[f"least_{place}_odds"] = zeroifnull(array_min(odds))
    return features


def _build_features(
    word_odds: dict[str, dict[str, float]], dropout: float = 0.0
) -> dict[str, Column]:
    candidate, path, before, after = map(text_or_empty, _FINDING_COLUMNS)
    length = greatest(F.length(candidate), lit(1))
    name = array_join(_context_words()["name"], " ")

    def share(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def has(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}").cast("int")

    in_dictionary = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return {
        "length": F.length(candidate),
        "distinct_characters": F.size(array_distinct(split(candidate, ""))),
        "digits": share(r"\d"),
        "capitals": share("[A-Z]"),
        "separators": share("[-_./]"),
        "blanks": share(" "),
        "letter_digit_transitions": share(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": share("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "repeats": share(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(candidate, in_dictionary, "")) / length,
        "has_known_format": candidate.rlike("|".join(KNOWN_FORMATS.values())).cast(
            "int"
        ),
        "is_template": has(candidate, r"^[$<{%].*[}>)%]$"),
        **{cue: has(path, pattern) for cue, pattern in PATH_PATTERNS.items()},
        **_context_features(word_odds, dropout),
        "named_as_credential": greatest(
            has(name, CREDENTIAL_WORD_PATTERN), has(before, r"://\S*:\z")
        ),
        "named_as_harmless": has(name, BENIGN_WORD_PATTERN),
        "is_assigned": has(before, r"[=:]\W{0,3}\z"),
        "is_assigned_to": has(after, r"\A[\"']? ?[=:]"),
        "near_credential_word": has(
            concat_ws(" ", before, after), CREDENTIAL_WORD_PATTERN
        ),
        "near_harmless_word": has(concat_ws(" ", before, after), BENIGN_WORD_PATTERN),
    }
