"""Test URL rules on known cases and n-gram models against a Python reference. Hosts are fictitious."""

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from ringledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_RULES,
    Rule,
    apply_rules,
    fit_platt,
    classify_urls,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"


def mean_log_likelihood(url: str, training_urls: set[str], order: int = 5) -> float:
    def char_ngrams(text: str) -> list[str]:
        padded = "\x02" * (order - 1) + text.lower() + "\x03"
        return [padded[i : i + order] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    total = 0.0
    for ngram in (ngram for text in training_urls for ngram in char_ngrams(text)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    for ngram in char_ngrams(url):
        probability = 1 / 256
        for start in reversed(range(order)):
            if counts := counts_by_context[ngram[start:-1]]:
                n_distinct = len(counts)
                probability = (counts[ngram[-1]] + n_distinct * probability) / (
                    counts.total() + n_distinct
                )
        total += log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.org/es/1?q=/x": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "://com/fr/a://b\nc": ("com", "/fr/a://b\nc", "com/fr/", ALLOW),
        "x://É.COM/de/": ("É.com", "/de/", "com/de/", BLOCK),
        "http://example.org?to=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        create_dataframe(spark, enumerate(cases), PAGES_SCHEMA), DEFAULT_RULES
    )
    assert_same_rows(
        result_df.drop("page_id"), [(url, *expected) for url, expected in cases.items()]
    )


def test_platt_scaling_recovers_coefficients_and_handles_single_class():
    scores = np.linspace(-2, 2, 21)
    positive_rate = 1 / (1 + np.exp(-(3 * scores - 1)))
    counts = 1e6 * np.concatenate((positive_rate, 1 - positive_rate))
    coefficients = fit_platt(np.tile(scores, 2), np.repeat([1.0, 0.0], 21), counts)
    assert coefficients == pytest.approx((3, -1), abs=0.01)
    assert fit_platt(scores, np.zeros(21), np.ones(21)) == pytest.approx(
        (0, -log(22)), abs=0.01
    )


def test_models_classify_urls_with_no_matching_rule(spark):
    allowed_urls = {
        f"https://school{i % 7}.test/library/article-{i}" for i in range(120)
    }
    blocked_urls = {
        f"http://win{i % 5}.invalid/casino/jackpot?bonus={i}" for i in range(120)
    }
    verdicts = dict.fromkeys(allowed_urls, ALLOW) | dict.fromkeys(blocked_urls, BLOCK)
    verdicts["http://win.example/CASINO/jackpot?bonus=1"] = BLOCK
    verdicts["https://school.example/library/article-1"] = ALLOW
    urls = [*verdicts, None, "", "😀\n😀", "http://long.example/" + "ab" * 10_000]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, [*enumerate(urls)] * 2 + [(None, "")], PAGES_SCHEMA)
    )
    classified_rows = classify_urls(
        pages_df, [Rule(ALLOW, "test"), Rule(BLOCK, "invalid")]
    ).collect()

    assert Counter(row.page_id for row in classified_rows) == Counter(
        [*range(len(urls))] * 2 + [None]
    )
    by_url = {
        urls[row.page_id]: row for row in classified_rows if row.page_id is not None
    }
    assert {url: by_url[url].verdict for url in verdicts} == verdicts
    for url in urls[-8:]:
        expected = mean_log_likelihood(url or "", blocked_urls) - mean_log_likelihood(
            url or "", allowed_urls
        )
        assert by_url[url].log_ratio == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.example/")]])
def test_allows_all_urls_without_training_examples(spark, rows):
    classified_df = classify_urls(create_dataframe(spark, rows, PAGES_SCHEMA), rules=[])
    assert_same_rows(
        classified_df.select("verdict", "reject_probability"),
        [(ALLOW, 0.5)] * len(rows),
    )
