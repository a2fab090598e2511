import random

import pytest

from cartlake.llm import jobs, url_filter
from cartlake.llm.url_filter import classify_urls
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    make_corpus_with_ids,
)


def apply_url_rules(docs, rules=jobs.URL_RULES, **options):
    rules_df = docs.sparkSession.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    return classify_urls(
        docs.withColumnRenamed("text", "url"), rules_df, "doc_id", **options
    )


def test_host_and_path_matching_and_rule_precedence(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/es/" + "b/" * 50_000
    cases = {
        "https://shop.com/a?b#c": ("shop.com", "/a", "com/", "allow"),
        "http://M.Example.COM/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/\nx://b.com/": (
            "É.net",
            "/fr/\nx://b.com/",
            "net/fr/",
            "block",
        ),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[1:]
        for row in collect_sorted_by_id(apply_url_rules(make_corpus(spark, cases)))
    ] == list(cases.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_do_not_affect_results(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        expected.append(max(matching_rules, default=(0, 0, "review", None))[2:])
    docs = make_corpus(spark, [f"http://{host}{path}" for host, path in urls])
    result = apply_url_rules(docs, rules, default="review", prefix_bytes=1)
    assert ("Broadcast" in get_executed_plan(result)) == bool(broadcast_bytes)
    assert [(row.verdict, row.rule) for row in collect_sorted_by_id(result)] == expected


def test_duplicate_rows_null_keys_and_incomplete_rules(spark):
    docs = make_corpus_with_ids(
        spark, [(None, "h://a.org/x"), (1, "h://b.org"), (1, "h://b.org"), (2, None)]
    )
    rules = [
        ("B.org", None, "block"),
        ("b.org", "", "block"),
        (None, "", "block"),
        ("org", "/", None),
    ]
    assert [
        (row.doc_id, row.rule)
        for row in collect_sorted_by_id(apply_url_rules(docs, rules))
    ] == [
        (None, None),
        (1, "b.org"),
        (2, None),
    ]


def test_empty_corpus_and_empty_rules(spark):
    assert apply_url_rules(make_corpus(spark, [])).collect() == []
    assert apply_url_rules(make_corpus(spark, ["h://a/b"]), []).collect() == [
        (0, "a", "/b", None, "allow")
    ]
