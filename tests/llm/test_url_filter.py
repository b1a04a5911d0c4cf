import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import bag, create_df, plan_text
from tests.llm.corpora import with_conflicting_columns
from wardlens.llm import queries, url_filter

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, rules, urls, **options):
    index = url_filter.build_index(
        with_conflicting_columns(create_df(spark, RULES_SCHEMA, rules)), **options
    )
    return url_filter.classify_urls(
        with_conflicting_columns(create_df(spark, "page_id bigint, url string", urls)),
        index,
    )


@pytest.mark.parametrize("options", [{}, {"max_bytes": 0}], ids=["mapped", "joined"])
def test_classifies_edge_case_urls(spark, options):
    long_host = "a." * 50_000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "HTTP://M.Example.COM/en/a?b#c": (
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.net/fr/\nhttp://com/": (
            "É.net",
            "/fr/\nhttp://com/",
            "net/fr/",
            "block",
        ),
        f"://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
    }
    urls = [*enumerate(cases), (None, ""), (None, "")]
    assert bag(run_url_filter(spark, queries.URL_RULES, urls, **options)) == Counter(
        (page_id, *cases[url]) for page_id, url in urls
    )


@pytest.mark.parametrize(
    "options", [{"file_bytes": 1000}, {"max_bytes": 0}], ids=["several files", "joined"]
)
def test_random_rules_match_brute_force(spark, as_if_large, options):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/é", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [random_host_and_path() for _ in range(400)]

    def classify_brute_force(host, path):
        matches = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    invalid_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("", "", "block"),
        ("a", "b", "block"),
    ]
    result_df = run_url_filter(
        spark,
        rules + invalid_rules,
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(url_parts)],
        **options,
    )
    assert bag(result_df) == Counter(
        (page_id, *parts, *classify_brute_force(*parts))
        for page_id, parts in enumerate(url_parts)
    )


def test_digest_collisions_are_resolved_by_key():
    digest_array = url_filter.DigestArray(
        pa.record_batch({"digest": [-5, 7, 7, 7, 9], "key": list("abcde")})
    )
    indices = digest_array.find(
        np.array([7, 7, 7, -5, 8, 10, 9]), pa.array(list("dbxaeea"))
    )
    assert indices.tolist() == [3, 1, -1, 0, -1, -1, -1]


def test_handles_empty_tables_and_null_path_without_shuffle(spark):
    assert run_url_filter(spark, [], [(1, "http://a/")]).collect() == [
        (1, "a", "/", None, "allow")
    ]
    assert run_url_filter(spark, queries.URL_RULES, []).isEmpty()
    result_df = run_url_filter(spark, [("A", None, "block")], [(1, "http://a")])
    assert result_df.collect() == [
        (1, "a", "", "a", "block")
    ] and "Exchange" not in plan_text(result_df)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="verdict Block"):
        run_url_filter(spark, [("a", "/", "Block")], [])
