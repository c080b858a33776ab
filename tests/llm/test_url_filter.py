"""Tests for the URL filter's rules and classifier, using synthetic URLs."""

from __future__ import annotations

from random import Random

import numpy as np

from cairnway.llm.production import URL_RULES
from cairnway.llm.url_filter import apply_rules, fit_url_model, classify_urls
from tests.llm.support import generate_words
from tests.support import rows, table

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark, strategy):
    long_host = "a." * 50_000 + "net"
    cases = {
        "https://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://internet/": ("internet", "/", None, None),
        "://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", "allow"),
        "http://É.example.com/de/#": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    edge_case_rules = [
        ("TIE.org", "/", "block"),
        ("tie.org", "/", "allow"),
        (None, "/", "block"),
    ]
    result_df = apply_rules(
        pages(spark, cases),
        table(spark, RULES_SCHEMA, [*URL_RULES, *URL_RULES, *edge_case_rules]),
    )
    assert rows(result_df.drop("url")) == [
        (i, *expected) for i, expected in enumerate(cases.values())
    ]


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    rng = Random(1)

    def generate_examples(count: int) -> list[tuple[str, str]]:
        templates = {
            "http://{}casino{}.com/": "block",
            "http://{}.com/free-pills/{}": "block",
            "http://{}.com/history/casino{}": "allow",
            "http://{}news.com/{}": "allow",
        }
        sampled = rng.choices(list(templates), k=count)
        return [
            (template.format(*generate_words(rng, 2)), templates[template])
            for template in sampled
        ]

    examples = [*generate_examples(200), (None, "block"), ("http://unsure.com/", None)]
    model = fit_url_model(table(spark, "url string, verdict string", examples))
    urls, expected = zip(*generate_examples(400))
    rules_df = table(spark, RULES_SCHEMA, [("legalcasino.com", "", "allow")])
    classified_df = classify_urls(
        pages(spark, ["http://legalcasino.com/", *urls]), rules_df, model
    )
    overridden_row, *predicted_rows = rows(
        classified_df.select("page_id", "verdict", "block_probability")
    )
    assert overridden_row[1] == "allow" and overridden_row[2] > 0.5
    assert (
        np.mean([row[1] == verdict for row, verdict in zip(predicted_rows, expected)])
        > 0.98
    )
