"""URL filtering: allow or block pages by explicit rules, falling back to a trained classifier."""

from __future__ import annotations

import math
import string
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from importlib import resources

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    translate,
    when,
    xxhash64,
)

from chartsift.llm.frames import (
    bounded_sample,
    restore_columns,
    join_on_row_key,
    numbers,
    set_aside,
    checkpoint,
    with_row_key,
)
from chartsift.operators.joins import join_lookup
from chartsift.operators.shaping import with_columns_no_inline

ALLOW = "allow"
BLOCK = "block"

_GRAM_LENGTHS = (3, 4, 5, 6)
_REG_PARAM = 3e-4
_THRESHOLD_STEPS = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def domain(self) -> str:
        """The host normalized for matching. Only ASCII letters are lowercased."""
        return self.host.encode().lower().decode()

    @property
    def name(self) -> str:
        return self.domain + self.path

    def fits(self) -> Column:
        return concat(lit("."), "host").endswith(f".{self.domain}") & col(
            "path"
        ).startswith(self.path)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(expr("coalesce(url, '')"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return with_columns_no_inline(df, host=_lower_ascii(host), path=path)


def _with_char_ngrams(df: DataFrame) -> DataFrame:
    """Add ``grams``, the hashed character n-grams of the host and path.

    Both are padded with spaces, and each run of non-letters collapses to one space. As a result,
    ``ads.`` and ``-ads2/`` share word-boundary n-grams that ``roads`` does not have.
    """
    normalize_sql = r"regexp_replace(lower(' ' || {} || ' '), r'\P{{L}}+', ' ')".format
    df = with_columns_no_inline(
        df,
        host_words=expr(normalize_sql("host")),
        path_words=expr(normalize_sql("path")),
    )
    ngrams = [
        f"regexp_extract_all({part}_words, '(?=(.{{{n}}}))')"
        for part in ("host", "path")
        for n in _GRAM_LENGTHS
    ]
    return with_columns_no_inline(
        df, grams=expr(f"transform(concat({', '.join(ngrams)}), gram -> hash(gram))")
    )


@dataclass(frozen=True)
class ThresholdMetrics:
    """Classification metrics on labelled URLs when blocking above ``threshold``."""

    threshold: float
    caught: int
    missed: int
    wrongly_blocked: int

    @property
    def precision(self) -> float:
        return 1 - self.wrongly_blocked / max(self.caught + self.wrongly_blocked, 1)

    @property
    def recall(self) -> float:
        return 1 - self.missed / max(self.caught + self.missed, 1)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed n-grams. Features are binary so that a long URL does not dilute a word's signal.

    ``held_out`` holds the selected threshold's metrics on the validation hosts, if the threshold was tuned.
    """

    intercept: float
    weights: Sequence[float] = (0.0,)
    held_out: ThresholdMetrics | None = None

    @property
    def threshold(self) -> float:
        return self.held_out.threshold if self.held_out else 0.5

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the block ``probability`` predicted from ``grams``, or 0 for rows with no n-grams."""
        weights = numbers(self.weights)
        num_features = len(self.weights)
        feature_indices = expr(
            f"array_distinct(transform(grams, gram -> pmod(hash(gram), {num_features})))"
        )
        margin = aggregate(
            feature_indices, lit(self.intercept), lambda acc, idx: acc + weights[idx]
        )
        return with_columns_no_inline(
            df,
            probability=when(size("grams") > 0, 1 / (1 + exp(-margin))).otherwise(0.0),
        )


def _select_examples(labelled_df: DataFrame, url: str, label: str) -> DataFrame:
    return (
        set_aside(labelled_df, url=url, blocked=label)
        .selectExpr("url", "boolean(blocked) AS blocked")
        .dropna()
    )


def _distinct_labels(examples: DataFrame) -> set[bool]:
    return set(examples.agg(collect_set("blocked")).first()[0])


def _fit(examples: DataFrame, num_features: int) -> UrlModel:
    """Fit a model on ``grams``. The ``blocked`` label must contain both classes."""
    train_df = examples.selectExpr("double(blocked) AS label", "grams")
    features_df = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    ).transform(train_df)
    lr_model = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=15
    ).fit(features_df)
    return UrlModel(
        lr_model.intercept, lr_model.coefficients.toArray().round(4).tolist()
    )


def _compute_tradeoffs(examples: DataFrame, model: UrlModel) -> list[ThresholdMetrics]:
    bucket = ceil(col("probability") * _THRESHOLD_STEPS)
    counts = (
        model.with_probability(examples).groupBy(bucket, "blocked").count().collect()
    )

    def compute_metrics(cutoff: int) -> ThresholdMetrics:
        def count(predicted: bool, actual: bool) -> int:
            return sum(
                n_rows
                for bucket, blocked, n_rows in counts
                if (bucket > cutoff, blocked) == (predicted, actual)
            )

        return ThresholdMetrics(
            cutoff / _THRESHOLD_STEPS,
            count(True, True),
            count(False, True),
            count(True, False),
        )

    return [compute_metrics(cutoff) for cutoff in range(1, _THRESHOLD_STEPS)]


def evaluate_thresholds(
    labelled_df: DataFrame, model: UrlModel, *, url: str = "url", label: str = "blocked"
) -> list[ThresholdMetrics]:
    """Compute metrics at thresholds 0.05, 0.10, ..., 0.95 on labelled data of any size, ignoring null URLs and labels."""
    return _compute_tradeoffs(
        _with_char_ngrams(
            _with_host_and_path(_select_examples(labelled_df, url, label))
        ),
        model,
    )


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 100_000,
    num_features: int = 2**16,
    held_out_percent: int = 25,
    miss_cost: float = 1.0,
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Train a logistic regression on at most ``max_examples`` distinct URLs with boolean labels.

    The threshold is tuned on a validation split of ``held_out_percent`` of the hosts, using a model trained
    on the other hosts. It minimizes the error cost, where a false negative costs ``miss_cost`` false positives,
    with ties going to the threshold closest to 0.5. The final weights are fitted on all examples. If either
    split is missing a class, the threshold defaults to 0.5.

    Rows with a null URL or label are ignored. A model trained on no examples blocks nothing.
    """
    examples = _with_char_ngrams(
        _with_host_and_path(
            bounded_sample(_select_examples(labelled_df, url, label), max_examples)
        )
    )
    if len(classes := _distinct_labels(examples)) < 2:
        return UrlModel(math.inf if any(classes) else -math.inf)
    model = _fit(examples, num_features)
    is_held_out = pmod(xxhash64("host"), lit(100)) < held_out_percent
    train_df = examples.where(~is_held_out)
    validation_df = examples.where(is_held_out)
    if any(
        len(_distinct_labels(split_df)) < 2 for split_df in (train_df, validation_df)
    ):
        return model

    def cost(metrics: ThresholdMetrics) -> tuple[float, float]:
        return metrics.wrongly_blocked + miss_cost * metrics.missed, abs(
            metrics.threshold - 0.5
        )

    return replace(
        model,
        held_out=min(
            _compute_tradeoffs(validation_df, _fit(train_df, num_features)), key=cost
        ),
    )


def load_seed_urls(spark: SparkSession) -> DataFrame:
    """Load hand-labelled ``url``, ``blocked`` and ``category`` rows from ``labelled_urls.toml``, to extend with your own."""
    seeds = tomllib.loads(
        resources.files(__package__).joinpath("labelled_urls.toml").read_text("utf-8")
    )
    groups = [
        [verdict, category, entries]
        for verdict in seeds
        for category, entries in seeds[verdict].items()
    ]
    groups_df = spark.range(0, 1, 1, 1).select(explode(lit(groups)).alias("group"))
    return groups_df.selectExpr(
        "group", r"explode(regexp_extract_all(group[2], r'\S+', 0)) AS entry"
    ).selectExpr(
        "regexp_replace(entry, '^([^/]*)', 'https://$1.example') AS url",
        "group[0] = 'blocked' AS blocked",
        "group[1] AS category",
    )


def _match_rules_inline(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``ruling``, the name and verdict of the first matching rule in priority order."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name),
        reverse=True,
    )
    match_exprs = [
        when(rule.fits(), lit([rule.name, rule.verdict])) for rule in sorted_rules
    ]
    return with_columns_no_inline(
        df, ruling=coalesce(*match_exprs, lit(None).cast("array<string>"))
    )


def _match_rules_by_join(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``ruling`` using equi-joins, which scale to any number of rules.

    Each URL is joined on its domain suffixes, then on its path prefixes at the lengths used by that
    domain's rules. This avoids a Cartesian product for domains with many pages and many rules.
    """
    rules = set_aside(rules, verdict="verdict", host="host", path="path").dropna(
        subset=["verdict", "host"]
    )
    domain = _lower_ascii("host").alias("domain")
    rules = checkpoint(
        rules.select(
            "verdict", domain, expr("coalesce(path, '/') AS start")
        ).distinct(),
        "url-rules",
    )
    invalid_verdict = f"max(IF(verdict IN ('{ALLOW}', '{BLOCK}'), NULL, verdict))"
    invalid_verdict, max_depth = rules.selectExpr(
        invalid_verdict, r"coalesce(max(size(split(domain, r'\.'))), 1)"
    ).first()
    if invalid_verdict is not None:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {invalid_verdict!r}")

    domain_suffixes = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    candidates = df.selectExpr(
        "row_key", "path", f"explode({domain_suffixes}) AS domain"
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("start")).alias("lengths")
    )
    candidates = join_lookup(
        candidates, prefix_lengths, "domain", "inner", spread_by="row_key"
    )
    join_keys = "transform(filter(lengths, n -> n <= length(path)), n -> array(domain, left(path, n)))"
    candidates = checkpoint(
        candidates.selectExpr("row_key", f"explode({join_keys}) AS place"), "url-places"
    )
    rule_lookup = rules.selectExpr(
        "array(domain, start) AS place", "domain || start AS name", "verdict"
    )
    matches = join_lookup(
        candidates, rule_lookup, "place", "inner", spread_by="row_key"
    )
    best_rule = expr(
        f"max_by(array(name, verdict), struct(length(name), verdict = '{BLOCK}', name)) AS ruling"
    )
    return join_on_row_key(df, matches.groupBy("row_key").agg(best_rule))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float | None = None,
    url: str = "url",
    key: str = "page_id",
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties going to the block rule. If no rule matches, a
    page is blocked when its probability exceeds ``threshold``, which defaults to the model's. A null URL,
    or one without ``://``, has an empty host and path. It has no features, so its probability is 0 and
    it is allowed. Each row, including duplicates, is classified independently and without truncation, in
    time linear in its length. There is no shuffle, so host skew adds no cost.
    Other columns pass through unless an output column has the same name. Empty input gives empty output.

    Pass a large blocklist as a DataFrame of ``verdict``, ``host`` and ``path``. The results are the same
    as with a list, but the pages are shuffled once, by ``key``. Rules with a null verdict or host are
    ignored, duplicate rules are dropped, and a null path defaults to ``/``.
    """
    if isinstance(rules, DataFrame):
        df = _match_rules_by_join(
            _with_host_and_path(with_row_key(set_aside(pages, id=key, url=url))), rules
        )
    else:
        df = _match_rules_inline(_with_host_and_path(set_aside(pages, url=url)), rules)
    df = model.with_probability(_with_char_ngrams(df))
    probability = col("probability")
    exceeds_threshold = probability > (
        model.threshold if threshold is None else threshold
    )
    verdict = coalesce(
        col("ruling")[1], when(exceeds_threshold, BLOCK).otherwise(ALLOW)
    )
    output_columns = {
        "rule": col("ruling")[0],
        "verdict": verdict,
        "block_probability": probability,
    }
    return restore_columns(df, pages, "host", "path", **output_columns)
