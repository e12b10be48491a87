import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from classpulse.operators import cleaning
from classpulse.operators.keywords import fixed_texts
from tests.helpers import session_rows

KEYS = ["yoga", "^hot", "yoga$", "hot.*yoga", r"\bflow\b", "spin|box", "(aqua )?fit", "[bc]ox", "a", "",
        "fl?ow", "yo+ga", "power{2}", "Yoga", "é", "box\\.", "hot  *yoga", "ana"]
NAMES = ["Hot Yoga", "Hot  Power Yoga", "Flow", "Fow", "Slow Flows", "Spin", "Box.", "Boxing", "Aqua Fit",
         "ÉNERGIE", "a", "", None, "Powerr Yooga"]


def ruleset(spark, keys):
    rows = [(k, ["classname", "instructor"][key == "ana"], key) for k, key in enumerate(keys)]
    table = spark.createDataFrame(rows, "rule_id long, category string, key string")
    return cleaning.active_cleaning_rules(table)


def test_index_finds_what_trying_every_rule_finds(spark, monkeypatch):
    rows = session_rows(spark, [{"session_id": k, "class_name": name, "instructor": who}
                                for k, (name, who) in enumerate(
                                    (n, w) for n in NAMES for w in ("Bo", "Ana", None))])
    rules = ruleset(spark, [*KEYS, "yoga"])
    found = []
    for limit in (64, 0):
        monkeypatch.setattr(cleaning, "RULES_IN_ROW", limit)
        few = rules.where("key not in ('', 'a')")
        found.append((sorted(cleaning.keyword_matches(rows, rules).collect()),
                      sorted(r["session_id"] for r in cleaning.drop_keyword_matches(rows, few).collect())))
    assert found[0] == found[1] and len(found[0][0]) > 60 and len(found[0][1]) > 3


def test_broken_rule_is_reported_and_matches_nothing(spark, caplog):
    rows = session_rows(spark, [{"session_id": 1}])
    rules = ruleset(spark, ["(yoga", "yoga"])
    assert [tuple(r) for r in cleaning.keyword_matches(rows, rules).collect()] == [(1, 1)]
    assert "'(yoga' is no regular expression" in caplog.text


@given(st.text("ab.^$+*?{}2|()[]\\", max_size=8), st.text("ab2.", max_size=12))
def test_every_match_contains_the_fixed_texts(pattern, text):
    try:
        match = re.search(pattern, text)
    except re.error:
        return
    if match:
        assert all(part in text for part in fixed_texts(pattern))


@pytest.mark.parametrize("key, parts", [("hot.*yoga", ["hot", "yoga"]), (r"\bflow\b", ["flow"]),
                                        ("ab?c", ["a", "c"]), ("spin|box", []), (r"\d+ min", [])])
def test_fixed_texts(key, parts):
    assert fixed_texts(key) == parts


def test_thousands_of_rules_cost_little_more_than_a_few(spark):
    rows = (session_rows(spark, [{}]).drop("session_id", "class_name").crossJoin(
        spark.range(200_000).selectExpr("id session_id", "concat('Class ', id % 20000) class_name")))
    taken = {}
    for count in (30, 3000, 30, 3000):
        rules = ruleset(spark, [f"class {k}77$" for k in range(count)])
        start = time.monotonic()
        assert cleaning.keyword_matches(rows, rules).count() > 0
        taken[count] = time.monotonic() - start
    assert taken[3000] < 3 * taken[30] + 3
