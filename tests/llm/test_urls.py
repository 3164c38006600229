import re
from random import Random

import pyarrow as pa
import pytest

from burstlens.llm.urls import apply_url_rules, create_rule_table
from burstlens.operators import keyed
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.rows import collect_tuples

RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "ads.org", None),
    ("allow", "a.b.com", "/"),
    ("block", "b.com", "/xy"),
    ("allow", "tie.com", "/"),
    ("block", "tie.com", "/"),
]


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(spark, pa.Table.from_pylist(records, schema))


def test_url_parsing_and_rule_precedence(spark):
    deep_host = "a." * 5000 + "net"
    deep_path = "/b" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://net/#x": ("net", "/", "net/", "block"),
        "HTTP://É.EXAMPLE.NET/en/A?b": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://myexample.net/en/x://y": ("myexample.net", "/en/x://y", "net/", "block"),
        "http://www.ads.org": ("www.ads.org", "", "ads.org", "block"),
        "http://b.com/xyz\n": ("b.com", "/xyz\n", "b.com/xy", "block"),
        "http://a.b.com/xy": ("a.b.com", "/xy", "a.b.com/", "allow"),
        "http://tie.com/": ("tie.com", "/", "tie.com/", "block"),
        f"http://{deep_host}{deep_path}": (deep_host, deep_path, "net/", "block"),
    }
    verdicts_df = apply_url_rules(
        pages(spark, enumerate(cases)), create_rule_table(spark, RULES)
    )
    assert [row[1:] for row in collect_tuples(verdicts_df)] == list(cases.values())
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_shuffle_join_with_prefix_collisions_matches_brute_force(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 10)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_parts)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    urls = [generate_host_and_path(5) for _ in range(300)]

    def get_expected_verdict(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matching_rules, default=(0, 0, "block", None))[2:]

    pages_df = pages(spark, enumerate(f"http://{host}{path}" for host, path in urls))
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), default="block", prefix_bytes=1
    )
    assert "Broadcast" not in get_physical_plan(verdicts_df)
    expected = [(n, *get_expected_verdict(*url)) for n, url in enumerate(urls)]
    assert collect_tuples(verdicts_df, "page_id", "verdict", "rule") == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = pages(
        spark, [(1, "x://a.net/"), (1, "x://a.net/"), (None, "x://b.net/")]
    )
    rules_df = create_rule_table(spark, RULES)
    assert collect_tuples(apply_url_rules(pages_df, rules_df), "page_id", "rule") == [
        (None, "net/"),
        (1, "net/"),
    ]
    assert (
        collect_tuples(
            apply_url_rules(pages_df, create_rule_table(spark, [])), "verdict"
        )
        == [("allow",)] * 2
    )
    assert apply_url_rules(pages(spark, []), rules_df).isEmpty()


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="malformed"):
        apply_url_rules(spark.range(0), create_rule_table(spark, [rule]))
