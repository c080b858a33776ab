"""Allow or block URLs using curated rules, falling back to a trained model if none matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.arrays import make_text_udf
from cairnway.llm.columns import ascii_lower, once, null_to_empty
from cairnway.llm.findings import join_findings
from cairnway.llm.sampling import SampleLimit, labelled_sample
from cairnway.llm.url_model import UrlModel
from cairnway.operators.joins import LookupTable, size_in_bytes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# URLs produce several features per character, so they use smaller batches than ordinary text.
_SLICE_BYTES = 256 * 1024


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return once(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1), ascii_lower
    )


def extract_path(url: str | Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Host and path are empty for null or without ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, then by ``block``. If no rule matches, ``rule`` and ``verdict``
    are null. Rules containing a null are ignored.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    rule_name = F.concat("domain", "path")
    ranked_rule = F.struct(
        F.length(rule_name),
        F.length("domain"),
        "verdict",
        "path",
        rule_name.alias("rule"),
    )
    rules_by_domain = rules.groupBy("domain").agg(
        F.collect_set(ranked_rule).alias("rules")
    )
    max_depth, size_bytes = rules_by_domain.agg(
        F.max(F.size(_host_labels("domain"))), size_in_bytes(rules_by_domain)
    ).first()

    hosts = pages.select(extract_host("url").alias("host")).distinct()
    host_suffixes = hosts.select(
        "host",
        F.explode(_domain_suffixes(F.col("host"), max_depth or 1)).alias("domain"),
    )
    rules_by_host = (
        LookupTable(rules_by_domain, ["domain"], size_bytes)
        .join(host_suffixes)
        .groupBy("host")
        .agg(F.flatten(F.collect_list("rules")))
    )

    def select_rule(candidates: Column) -> Column:
        def match_path(path: Column) -> Column:
            best_match = F.array_max(
                F.filter(candidates, lambda rule: path.startswith(rule["path"]))
            )
            fields = (best_match[field].alias(field) for field in ("rule", "verdict"))
            return F.struct(
                extract_host("url").alias("host"), path.alias("path"), *fields
            )

        return once(extract_path("url"), match_path)

    return join_findings(pages, extract_host("url"), rules_by_host, select_rule)


def fit_url_model(
    labelled_df: DataFrame,
    sample_limit: SampleLimit = SampleLimit(10_000, 400_000),
    penalty: float = 0.1,
) -> UrlModel:
    """Fit a model on a sample of ``url`` and ``verdict`` rows, capped by ``sample_limit``.

    Verdicts other than ``allow`` and ``block`` are ignored. URLs are deduplicated by host and path.
    """
    label = F.when(F.col("verdict") == BLOCK, 1).when(F.col("verdict") == ALLOW, 0)
    training_df = labelled_df.select(
        _host_and_path().alias("text"), label.alias("label")
    )
    return UrlModel.fit(*labelled_sample(training_df, (0, 1), sample_limit), penalty)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add the model's ``block_probability`` and fill in each null ``verdict``.

    A URL with no matching rule is blocked if its probability exceeds ``threshold``. If ``model`` is
    omitted, one is fitted on the URLs that match a rule, generalising the rules to similar URLs.
    With no training data, all URLs are allowed. A null URL is treated as an empty string. Other
    columns pass through unless their names collide with an output column.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or fit_url_model(labelled_df)
    probability = make_text_udf(model.probabilities, "double", _SLICE_BYTES)(
        _host_and_path()
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return labelled_df.withColumn("block_probability", probability).withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )


def _host_and_path() -> Column:
    return F.concat(extract_host("url"), extract_path("url"))


def _host_labels(host: str | Column) -> Column:
    return F.split(host, r"\.")


def _domain_suffixes(host: Column, max_depth: int) -> Column:
    """Return the host's domain suffixes, from one label up to ``max_depth`` labels."""

    def build_suffixes(labels: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
        return F.transform(
            sizes, lambda size: F.array_join(F.slice(labels, -size, size), ".")
        )

    return once(_host_labels(host), build_suffixes)
