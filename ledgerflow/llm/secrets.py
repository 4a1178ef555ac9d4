"""Find credentials in documents with an inverted index of trigrams.

A rule is a regular expression. Most rules can only match a text that holds
certain three-letter strings: ``AKIA`` needs ``aki`` and ``kia``. These are
derived from the expression as alternatives, each a set of trigrams that must
all occur. The index lists, for every trigram that some rule needs, the
documents that hold it; intersecting the lists gives the few documents on
which a rule is run. A rule without mandatory trigrams is run on every text.
"""

from __future__ import annotations

import re._constants as regex_parts
import re._parser as regex_parser
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import whole_text


class Rule(NamedTuple):
    """A kind of secret; group ``value`` of a match must have ``least`` characters or more."""
    kind: str
    pattern: str
    value: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github_token", r"gh[opsu]_[A-Za-z0-9]{36}"),
)

#: Stands for text about which an expression says nothing certain.
ANYTHING = "\0"
#: Beyond this many ways to write out a part of an expression, it counts as ANYTHING.
MAX_FORMS = 64

SECRETS_TYPE = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _forms(parts) -> set[str]:
    """The ways to write out a parsed expression, in lower case."""
    forms = {""}
    for op, arg in parts:
        if op is regex_parts.LITERAL:
            more = {chr(arg).lower()}
        elif op is regex_parts.IN and all(kind is regex_parts.LITERAL for kind, _ in arg):
            more = {chr(code).lower() for _, code in arg}
        elif op is regex_parts.SUBPATTERN:
            more = _forms(arg[3])
        elif op is regex_parts.BRANCH:
            more = set().union(*map(_forms, arg[1]))
        elif op is regex_parts.MAX_REPEAT and arg[1] == 1:
            more = {"", *_forms(arg[2])}
        elif op is regex_parts.MAX_REPEAT and arg[0] >= 1:
            more = {form + ANYTHING for form in _forms(arg[2])}
        else:
            more = {ANYTHING}
        if len(forms) * len(more) > MAX_FORMS:
            more = {ANYTHING}
        forms = {a + b for a, b in product(forms, more)}
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, of which every text with a match holds at least one set whole.

    Empty if a match needs no trigram at all.
    """
    needed = {frozenset(t for t in (form[i:i + 3] for i in range(len(form) - 2)) if ANYTHING not in t)
              for form in _forms(regex_parser.parse(pattern))}
    if frozenset() in needed:
        return []
    return sorted((s for s in needed if not any(other < s for other in needed)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams, in any letter case."""
    lower = F.col("_lower")
    held = F.array_compact(F.array(*[F.when(lower.contains(t), F.lit(t)) for t in trigrams]))
    return (docs.select("doc_id", F.lower(whole_text(F.col("text"))).alias("_lower"))
            .select(F.explode(held).alias("trigram"), "doc_id"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(doc_id, kinds): the rules that need to look at a document, by the index alone."""
    needs = [(t, rule.kind, i, len(every)) for rule in rules
             for i, every in enumerate(trigram_query(rule.pattern)) for t in sorted(every)]
    index = trigram_index(docs, sorted({n[0] for n in needs}))
    uses = F.array(*[F.struct(F.lit(t).alias("trigram"), F.lit(kind).alias("kind"),
                              F.lit(i).alias("way"), F.lit(size).alias("size")) for t, kind, i, size in needs])
    return (index.select("doc_id", F.explode(F.filter(uses, lambda u: u["trigram"] == F.col("trigram"))).alias("use"))
            .groupBy("doc_id", "use.kind", "use.way", "use.size").count()
            .where(F.col("count") >= F.col("size"))
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The places of a rule's matches in a text, counted in characters.

    The text between matches and the matches take turns, so their lengths add
    up to the places.
    """
    pattern = F.lit(rule.pattern)
    turns = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"),
        F.slice(F.split(text, rule.pattern, -1), 1, F.regexp_count(text, pattern)).alias("before"))

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["before"])
        end = start + F.length(turn["match"])
        place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                         end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.length(turn["value"]) >= rule.least, F.concat(so_far["found"], F.array(place)))
            .otherwise(so_far["found"]).alias("found"))

    nothing = F.array().cast(SECRETS_TYPE)
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add,
                       lambda out: out["found"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: (start, rank, kind, end) of each secret, by start, then rule.

    ``docs`` needs doc_id and text. Places count characters from 0, ends are
    exclusive. Matches of one rule never overlap, matches of different rules
    may. A missing or empty text has none, and an empty table gives an empty
    one. Repeated ids are fine: the index only decides which texts a rule
    looks at. A column named secrets is replaced.
    """
    docs = docs.drop("secrets")
    found = stored(candidates(docs, rules), "secret-candidates").withColumnsRenamed(
        {"doc_id": "_candidate", "kinds": "_kinds"})
    text = whole_text(F.col("text"))
    nothing = F.array().cast(SECRETS_TYPE)
    by_rule = []
    for rank, rule in enumerate(rules):
        places = _matches(text, rule, rank)
        if trigram_query(rule.pattern):
            places = F.when(F.array_contains("_kinds", rule.kind), places).otherwise(nothing)
        by_rule.append(places)
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
            .withColumn("secrets", F.sort_array(F.concat(*by_rule)))
            .drop("_candidate", "_kinds"))


def describe(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, secrets: Column, mark: str = "[REDACTED]") -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by a mark."""

    def cut(so_far: Column, secret: Column) -> Column:
        fresh = secret["start"] >= so_far["at"]
        piece = F.concat(F.substring(text, so_far["at"] + 1, secret["start"] - so_far["at"]), F.lit(mark))
        return F.struct(F.greatest(so_far["at"], secret["end"]).alias("at"),
                        F.when(fresh, F.concat(so_far["pieces"], F.array(piece)))
                        .otherwise(so_far["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, start, cut,
        lambda out: F.concat(F.array_join(out["pieces"], ""), F.substring(text, out["at"] + 1, F.length(text)))))
