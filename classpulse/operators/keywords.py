"""Finding which of many keyword rules match a session, without trying them all.

Most rules contain some fixed text that every match must hold. Rules are indexed by three
letters of it, and a rule is only tried on texts that have these letters somewhere.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from functools import reduce
from operator import and_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Letters of fixed text by which a rule is found.
LETTERS = 3
# A character with a repetition that may be none at all, or a part that stands for no fixed one.
NOT_FIXED = re.compile(r"\\[bB]|[^\\](?:[*?]|\{[^}]*\})[+?]?|[.^$+]", re.DOTALL)


def fixed_texts(pattern: str) -> list[str]:
    """Texts that every match of a regular expression contains, as far as they are easy to see.

    Patterns with alternatives, groups, character classes or escapes other than word
    boundaries give none.
    """
    runs = NOT_FIXED.sub("\n", pattern).split("\n")
    return [] if re.search(r"[|()\[\]\\{}*?]", "".join(runs)) else [r for r in runs if r]


def valid_rules(spark: SparkSession, rules: list[tuple[int, str, str]]) -> list[tuple[int, str, str]]:
    """The (id, key, column) rules whose key is a regular expression; others are logged."""
    compiler, kept = spark.sparkContext._jvm.java.util.regex.Pattern, []
    for rule in rules:
        try:
            compiler.compile(rule[1])
            kept.append(rule)
        except IllegalArgumentException:
            log.warning("cleaning rule %s ignored: %r is no regular expression", rule[0], rule[1])
    return kept


def _indexed(rules: list[tuple[int, str, str]]) -> list[tuple[int, str, str, str]]:
    """Rules with the letters that find them: of those in their fixed text, the ones that the
    fewest rules have. Rules without fixed text get none, and are tried on every text."""
    parts = [sorted({text[at:at + LETTERS] for text in fixed_texts(key)
                     for at in range(len(text) - LETTERS + 1)}) for _, key, _ in rules]
    common = Counter(part for held in parts for part in held)
    return [(*rule, min(held, key=common.__getitem__, default="")) for rule, held in zip(rules, parts)]


def indexed_matches(sessions: DataFrame, rules: list[tuple[int, str, str]]) -> DataFrame:
    """Each distinct combination of searched texts with the ``rule_id`` of every match.

    Rules are (id, key, column); the columns searched keep their names.
    """
    columns = sorted({column for _, _, column in rules})
    table = sessions.sparkSession.createDataFrame(
        _indexed(rules), "rule_id long, key string, target string, letters string")
    searched = F.explode(F.array(*[F.struct(F.lit(c).alias("target"), F.lower(c).alias("found"))
                                   for c in columns]))
    parts = F.expr(f"""array_distinct(concat(array(''), if(char_length(found) < {LETTERS}, array(),
        transform(sequence(1, greatest(1, char_length(found) - {LETTERS - 1})),
                  at -> substring(found, at, {LETTERS})))))""")
    texts = (sessions.select(*columns).distinct().select(F.struct(*columns).alias("texts"),
                                                         searched.alias("search"))
             .select("texts", "search.*").where("found IS NOT NULL"))
    return (texts.select("*", F.explode(parts).alias("letters")).join(table, ["target", "letters"])
            .where("found RLIKE key").select("texts.*", "rule_id"))


def with_matches(sessions: DataFrame, rules: list[tuple[int, str, str]], how: str) -> DataFrame:
    """Join sessions to the rules that match them; ``left_anti`` keeps those without any."""
    matches = indexed_matches(sessions, rules)
    if how == "left_anti":
        matches = matches.drop("rule_id").distinct()
    names = [c for c in matches.columns if c != "rule_id"]
    matches = matches.withColumnsRenamed({c: f"_{c}" for c in names})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names])
    return sessions.join(matches, same, how)
