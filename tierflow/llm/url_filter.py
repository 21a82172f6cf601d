"""Rule-based URL filtering with a fallback classifier over the words in the host and path.

URLs often concatenate words, as in ``freecasinobonus``. A unigram model segments them with Viterbi
search and multinomial naive Bayes scores the words, so the classifier generalizes from listed sites
to unlisted ones. Word counts and token weights are joined as DataFrames, so they can be any size.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    exp,
    explode,
    flatten,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    try_url_decode,
    when,
)

from tierflow.llm.skew import join_lookup, with_row_id
from tierflow.session import materialize

ALLOW, BLOCK = "allow", "block"
# Maximum length of a hostname label. Longer runs of letters are split into chunks of this length.
MAX_NAME_LENGTH = 63
_LETTERS_PATTERN = rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host and its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    Both are empty strings if the URL is null or contains no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def count_words(pages_df: DataFrame, text_col: str = "html") -> DataFrame:
    """Return each lowercased ``word`` outside markup tags with its ``count`` across all rows."""
    text = lower(regexp_replace(col(text_col), "<[^<>]*>", " "))
    words = explode(regexp_extract_all(text, lit(_LETTERS_PATTERN), 0))
    return pages_df.select(words.alias("word")).groupBy("word").count()


def segment_words(
    name: str, word_counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Split ``name`` into its most likely sequence of words.

    The probability of an out-of-vocabulary word decreases tenfold with each letter.
    """
    best_splits = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            count = word_counts.get(name[start:end])
            log_count = math.log10(count) if count else start - end
            candidates.append(
                (best_splits[start][0] + math.log10(total_count + 2) - log_count, start)
            )
        best_splits.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best_splits[end][1] : end])
        end = best_splits[end][1]
    return words[::-1]


def segment(names_df: DataFrame, word_counts_df: DataFrame) -> DataFrame:
    """Segment each ``name`` into ``words``. Names must be distinct and at most 63 characters long.

    Each name is joined to the counts of its own substrings, so no task needs the whole vocabulary.
    """
    word_counts_df = materialize(word_counts_df)
    total_count = word_counts_df.agg(F.sum("count")).first()[0] or 0

    @arrow_udf("array<string>")
    def segment_names(names: pa.Array, substring_counts: pa.Array) -> pa.Array:
        rows = (
            (name.as_py(), dict(counts.as_py()))
            for name, counts in zip(names, substring_counts)
        )
        return pa.array(
            [segment_words(*row, total_count) for row in rows], pa.list_(pa.string())
        )

    name, one = col("name"), lit(1)

    def get_substrings_from(start: Column) -> Column:
        lengths = sequence(one, F.length(name) - start + 1)
        return transform(lengths, lambda length: substring(name, start, length))

    substrings = flatten(transform(sequence(one, F.length(name)), get_substrings_from))
    candidates_df = names_df.select(
        name, explode(array_distinct(substrings)).alias("word")
    )
    candidate_counts_df = word_counts_df.join(
        candidates_df.select("word").distinct(), "word"
    )
    count_entries = collect_list(
        when(col("count").isNotNull(), struct("word", "count"))
    )
    return (
        join_lookup(candidates_df, candidate_counts_df, ["word"], spread_by="name")
        .groupBy(name)
        .agg(map_from_entries(count_entries).alias("known"))
        .select(name, segment_names(name, "known").alias("words"))
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    word_counts_df: DataFrame,
    smoothing: float = 1.0,
    id_col: str = "page_id",
    url_col: str = "url",
    blocked_col: str | None = None,
) -> DataFrame:
    """Return each row's ID, ``host``, ``path``, ``rule``, ``verdict`` and model ``block_score``.

    The longest matching rule sets the verdict, with ties going to the first one listed. The model
    is trained on URLs that match a rule or are labeled in the boolean ``blocked_col``. URLs with no
    matching rule are blocked if they score above 0.5. A null or malformed URL has no words, so its
    score is the fraction of blocked examples. If either class has no examples, all scores are 0.5.
    """
    host, path = parse_host_and_path(col(url_col))
    label = col(blocked_col) if blocked_col else lit(None)
    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    urls_df = with_row_id(
        pages_df.select(col(id_col), host, path, label.cast("boolean"))
        .toDF("id", "host", "path", "blocked")
        .withColumn("rule", coalesce(*rule_matches, lit(None).cast("array<string>")))
        .withColumn("blocked", coalesce(col("rule")[1] == BLOCK, "blocked"))
    )
    num_blocked, num_allowed = urls_df.agg(
        count_if("blocked"), count_if(~col("blocked"))
    ).first()
    log_odds = lit(0.0)
    if num_blocked and num_allowed:
        urls_df = urls_df.join(
            _sum_log_likelihood_ratios(urls_df, word_counts_df, smoothing),
            "row",
            "left",
        )
        log_odds = math.log(num_blocked / num_allowed) + coalesce("evidence", lit(0.0))
    predicted_verdict = when(F.round(log_odds, 9) > 0, BLOCK).otherwise(ALLOW)
    return urls_df.select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule")[0].alias("rule"),
        coalesce(col("rule")[1], predicted_verdict).alias("verdict"),
        F.round(1 / (1 + exp(-log_odds)), 9).alias("block_score"),
    )


def _sum_log_likelihood_ratios(
    urls_df: DataFrame, word_counts_df: DataFrame, smoothing: float
) -> DataFrame:
    """Sum the token log-likelihood ratios for each ``row``. A token is a (URL part, word) pair."""

    def extract_names(text: Column) -> Column:
        decoded = lower(coalesce(try_url_decode(text), text))
        normalized = regexp_replace(decoded, r"\d+", "0")
        return regexp_extract_all(normalized, lit(f"{_LETTERS_PATTERN}|0"), 0)

    url_parts = create_map(lit("host"), "host", lit("path"), "path")
    exploded_df = urls_df.select(
        "row", "blocked", explode(url_parts).alias("part", "text")
    )
    exploded_df = exploded_df.select(
        "row", "blocked", "part", explode(extract_names(col("text"))).alias("name")
    )
    name_counts_df = materialize(
        exploded_df.groupBy("part", "name").agg(
            count_if("blocked").alias("blocked"),
            count_if(~col("blocked")).alias("allowed"),
        )
    )
    segmented_df = segment(name_counts_df.select("name").distinct(), word_counts_df)
    tokens_df = materialize(
        name_counts_df.join(segmented_df, "name").withColumn("word", explode("words"))
    )

    class_sums = [F.sum(column).alias(column) for column in ("blocked", "allowed")]
    vocabulary_df = (
        tokens_df.groupBy("part", "word")
        .agg(*class_sums)
        .filter("blocked + allowed > 0")
    )
    totals = vocabulary_df.agg(*class_sums, F.count("*").alias("size")).first()

    def log_likelihood(class_col: str) -> Column:
        smoothed_total = (totals[class_col] or 0) + smoothing * max(totals["size"], 1)
        return log((col(class_col) + smoothing) / smoothed_total)

    log_ratio = (log_likelihood("blocked") - log_likelihood("allowed")).alias(
        "evidence"
    )
    log_ratio_sum = F.sum("evidence").alias("evidence")
    tokens_df = join_lookup(
        tokens_df,
        vocabulary_df.select("part", "word", log_ratio),
        ["part", "word"],
        spread_by="name",
    )
    name_scores_df = tokens_df.groupBy("part", "name").agg(log_ratio_sum)
    return (
        join_lookup(exploded_df, name_scores_df, ["part", "name"], spread_by="row")
        .groupBy("row")
        .agg(log_ratio_sum)
    )
