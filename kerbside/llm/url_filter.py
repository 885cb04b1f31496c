"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model uses only lexical URL features (lengths, depths, digits, entropy and query parameters) and
the block rates of labelled URLs with the same affixes. Everything runs in the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from kerbside.functions.literals import typed_literal
from kerbside.llm.corpus import deterministic_rand, sample_ids
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import checkpoint, materialize

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_RULES_TYPE = "array<struct<host string, path string, verdict string>>"
_AFFIXES = {
    "top_level_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "subdomain": "substring_index(host, '.', -3)",
    "extension": "regexp_extract(path, '[.]([^./]*)$')",
    "first_folder": "regexp_extract(path, '^/([^/]*)/')",
}
# Pseudo-count for smoothing each affix's block rate towards the overall rate.
_PRIOR_URLS = 5
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class UrlModel:
    """Overall and per-affix block rates, plus a GBT model if the training split had both classes."""

    block_rate: float
    affix_rates: DataFrame
    trees: GBTClassificationModel | None


def apply_rules(
    pages: DataFrame,
    rules: Mapping[str, str],
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``url``, ``host``, ``path``, matching ``rule`` and ``verdict`` for each input row.

    ``rules`` maps a host and path prefix, such as ``example.org/news/``, to ``allow`` or ``block``.
    A rule also matches the host's subdomains. The longest match wins, with ties broken by the longer
    host; if none matches, ``rule`` and ``verdict`` are null. Each URL is checked against every rule,
    which suits a hand-written policy. Pass lists with millions of entries to ``fit_url_model`` as
    labels instead.

    The host follows the first ``://`` and is lower-cased (ASCII only). A URL without that separator
    has an empty host and path, and a null URL is treated as empty.
    """
    parsed = _parse_urls(pages.select(id_column, url_column).toDF("id", "url"))
    sorted_rules = typed_literal(_sort_rules_by_specificity(rules), _RULES_TYPE)

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    return parsed.withColumn(
        "best", get(F.filter(sorted_rules, matches_url), 0)
    ).select(
        col("id").alias(id_column),
        "url",
        "host",
        "path",
        concat("best.host", "best.path").alias("rule"),
        "best.verdict",
    )


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    max_examples: int = 400_000,
    trees: int = 12,
    depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a model on at most ``max_examples`` distinct pairs of ``url`` and ``verdict``.

    To avoid target leakage, half of the sample is used to compute the affix block rates and the
    other half to train the trees. Rows with a null URL or a verdict other than ``allow`` or
    ``block`` are ignored. If the training split lacks either class, every URL is scored with the
    overall block rate, which is zero when there are no examples.
    """
    examples = labelled_urls.filter(
        col("verdict").isin(ALLOW, BLOCK) & isnotnull("url")
    )
    examples = examples.selectExpr("url AS id", f"double(verdict = '{BLOCK}') AS label")
    sample = _parse_urls(sample_ids(examples, max_examples, seed).toDF("url", "label"))
    is_training = deterministic_rand(seed + 1, "url") < 0.5
    block_rate, training_count, blocked_count = sample.agg(
        zeroifnull(avg("label")),
        count_if(is_training),
        count_if(is_training & expr("label = 1")),
    ).first()

    affix_entries = ", ".join(
        f"'{kind}', {affix_sql}" for kind, affix_sql in _AFFIXES.items()
    )
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        count("*") + _PRIOR_URLS
    )
    affix_rates = materialize(
        sample.filter(~is_training)
        .selectExpr(f"explode(map({affix_entries})) AS (kind, affix)", "label")
        .groupBy("kind", "affix")
        .agg(smoothed_rate.alias("rate"))
    )
    if blocked_count in (0, training_count):
        return UrlModel(block_rate, affix_rates, None)
    # Split points are sampled per partition, so fix the partitioning and order for a reproducible fit.
    training_df = checkpoint(
        _with_features(sample.filter(is_training), affix_rates, block_rate)
        .select("url", "label", "features")
        .repartition(training_count // _EXAMPLES_PER_TASK + 2, "url")
        .sortWithinPartitions("url", "label")
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)
    return UrlModel(block_rate, affix_rates, classifier.fit(training_df))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    *,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each input row.

    The verdict from ``apply_rules`` takes precedence. Otherwise a URL is blocked if its model score
    is at least ``threshold``. Null, empty and very long URLs are scored like any other. Duplicate
    rows get identical results, and empty input gives an empty result.
    """
    annotated = apply_rules(
        pages.select(id_column, url_column).toDF("page_id", "url"), rules
    )
    score = lit(model.block_rate)
    if model.trees:
        annotated = model.trees.transform(
            _with_features(annotated, model.affix_rates, model.block_rate)
        )
        score = vector_to_array(col("probability"))[1]
    verdict = coalesce("verdict", when(score >= threshold, BLOCK).otherwise(ALLOW))
    classified = annotated.select("page_id", "host", "path", "rule", verdict, score)
    return classified.toDF(id_column, "host", "path", "rule", "verdict", "score")


def lexical_features() -> dict[str, Column]:
    """Return named feature expressions over the ``url``, ``host`` and ``path`` columns."""
    query = regexp_extract("url", _URL_PATTERN, 3)
    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": regexp_count("host", lit("[^.]+")),
        "path_depth": regexp_count("path", lit("[^/]+")),
        "host_hyphens": regexp_count("host", lit("-")),
        "digit_ratio": expr("regexp_count(url, '[0-9]') / greatest(length(url), 1)"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": regexp_count(query, lit("[^&]+")),
    }


def _sort_rules_by_specificity(rules: Mapping[str, str]) -> list[dict[str, str]]:
    sorted_rules = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.find("/"), rule)):
        host, slash, path = rule.partition("/")
        if not host or not slash or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"{rule!r} must be a host and a path that are allowed or blocked"
            )
        sorted_rules.append(
            {"host": host.lower(), "path": slash + path, "verdict": rules[rule]}
        )
    return sorted_rules


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return df.withColumns(
        {"url": url, "host": host, "path": regexp_extract(url, _URL_PATTERN, 2)}
    )


def _with_features(
    df: DataFrame, affix_rates: DataFrame, block_rate: float
) -> DataFrame:
    for kind, affix_sql in _AFFIXES.items():
        rates = affix_rates.filter(col("kind") == kind).select(
            "affix", col("rate").alias(kind)
        )
        df = lookup(df.withColumn("affix", expr(affix_sql)), rates, "affix", "left")
    rates = (coalesce(kind, lit(block_rate)) for kind in _AFFIXES)
    features = array_to_vector(array(*lexical_features().values(), *rates))
    return df.withColumn("features", features).drop("affix", *_AFFIXES)


def _entropy(column_name: str) -> Column:
    """Return the character-level Shannon entropy of a string column, in bits."""
    characters = array_remove(array_distinct(split(column_name, "")), "")
    length = F.length(column_name)
    probabilities = transform(
        characters, lambda char: 1 - F.length(replace(column_name, char)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
