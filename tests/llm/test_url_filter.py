import random

import pytest

from kerbside.llm import queries, url_filter
from kerbside.llm.url_filter import ALLOW, BLOCK
from kerbside.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan, collect_rows, table

# All URLs in this file are synthetic.
CASES = [
    (
        "http://WWW.Example.ORG/es/x?q=/a#b",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", BLOCK),
    ("https://example.org/EN/17", "example.org", "/EN/17", "org/", ALLOW),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
    ("://com/de/", "com", "/de/", "com/de/", BLOCK),
    ("x://É.com/fr/a\nb", "É.com", "/fr/a\nb", "com/fr/", ALLOW),
    ("https://example.org?to=http://a.com/de/", "example.org", "", None, None),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("https://telecom/de/#x", "telecom", "/de/", None, None),
    ("http://a.net/" + "ab/" * 50_000, "a.net", "/" + "ab/" * 50_000, None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        table(spark, enumerate(urls), "page_id bigint, url string")
    )


def make_labelled_urls(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs, blocking random hosts, executables and long query strings."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        block_reason = rng.choice([None, None, None, "host", "file", "query"])
        host = (
            f"{rng.getrandbits(72):x}"
            if block_reason == "host"
            else rng.choice(["news", "wiki"])
        )
        file = f"{rng.randrange(9999)}.{'exe' if block_reason == 'file' else 'htm'}"
        query = "&".join(["a=b"] * (5 if block_reason == "query" else rng.randrange(2)))
        urls.append(
            (f"http://{host}.test/en/{file}?{query}", BLOCK if block_reason else ALLOW)
        )
    return urls


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(900, seed=1), (None, BLOCK), ("http://a.test/", None)]
    train_df = table(spark, rows * 2, "url string, verdict string")
    return url_filter.fit_url_model(
        with_conflicting_columns(train_df), max_examples=600, trees=4
    )


def test_lexical_features_match_hand_computed_values(spark):
    row = ("a://b-1.c/d/2?e&f#&", "aabc", "/d/2")
    features = url_filter.lexical_features()
    df = table(spark, [row], "url string, host string, path string").withColumns(
        features
    )
    actual = df.first().asDict()
    expected = {"length": 19, "path_depth": 2, "digit_ratio": 2 / 19, "parameters": 2}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert actual["host_entropy"] == pytest.approx(1.5)


def test_model_classifies_unseen_urls_without_python_udfs(spark, model):
    urls, labels = zip(*make_labelled_urls(300, seed=2))
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, urls), {}, model
    ).select("page_id", "verdict")
    assert (
        sum(
            labels[page_id] == verdict
            for page_id, verdict in collect_rows(classified_df)
        )
        >= 294
    )
    assert "Python" not in physical_plan(classified_df)


def test_rules_take_precedence_and_edge_case_urls_are_classified(spark, model):
    pages_df = make_pages_df(spark, [case[0] for case in CASES])
    results = url_filter.classify_urls(
        pages_df.union(pages_df), queries.URL_RULES, model
    ).collect()
    assert len(results) == 2 * len(set(results)) == 2 * len(CASES)
    for row in results:
        _, *expected_fields, verdict = CASES[row.page_id]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (verdict or (BLOCK if row.score >= 0.5 else ALLOW))


@pytest.mark.parametrize("verdict", [None, ALLOW, BLOCK])
def test_handles_single_class_or_unlabelled_training_data(spark, verdict):
    examples = [(f"http://{n}.test/", verdict) for n in range(9)]
    model = url_filter.fit_url_model(
        table(spark, examples, "url string, verdict string")
    )
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, ["http://new.test/"]), {}, model
    )
    assert classified_df.first().verdict == (verdict or ALLOW)


def test_empty_table_and_malformed_rule(spark, model):
    assert (
        collect_rows(
            url_filter.classify_urls(make_pages_df(spark, []), queries.URL_RULES, model)
        )
        == []
    )
    with pytest.raises(ValueError, match="host and a path"):
        url_filter.apply_rules(make_pages_df(spark, []), {"org": ALLOW})


def test_url_verdicts_classifies_every_page_deterministically(
    spark, spark_at_scale, data_dir
):
    results = queries.url_verdicts(spark, data_dir).collect()
    assert len(results) == read_table(spark, data_dir, "pages").count()
    assert {
        (row.rule, row.verdict) for row in results if row.rule
    } == queries.URL_RULES.items()
    assert {row.verdict for row in results if not row.rule} == {ALLOW, BLOCK}
    assert_rows_equal(
        queries.url_verdicts(spark_at_scale, data_dir), map(tuple, results)
    )
