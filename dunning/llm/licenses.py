"""Finds license notices in whole texts with ordered signatures, using Spark's own functions only.

Texts without any keyword are passed over. In the others, each place where a
signature's opening phrase stands is compared with the signatures that open
so, and a detection inside a better one is set aside.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.llm.license_rules import KEYWORDS, MAX_WORDS, Rule, license_rules

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_HITS = "array<struct<start:bigint,words:int,priority:int,label:string,opening:string,rule:int>>"


def _literal(rules: Sequence[Rule]) -> Column:
    """The rules by the first word of their opening, as one constant map."""
    first: dict[str, list[dict]] = {}
    for r in rules:
        first.setdefault(r.opening.split()[0], []).append(r._asdict())
    kind = "order int, label string, priority int, opening string, pattern string"
    return F.from_json(F.lit(json.dumps(first)), f"map<string, array<struct<{kind}>>>")


def _hits_at(words: Column, place: Column, rules: Column) -> Column:
    """The signatures that match from the word at ``place`` (from 0) on."""
    ahead = F.array_join(F.slice(words, place + 1, MAX_WORDS), " ")

    def hit(rule: Column) -> Column:
        found = F.call_function("regexp_extract", ahead, rule["pattern"], F.lit(0))
        size = F.when(found == "", 0).otherwise(F.size(F.split(found, " ")))
        return F.struct(place.cast("bigint").alias("start"), size.alias("words"), rule["priority"].alias("priority"),
                        rule["label"].alias("label"), rule["opening"].alias("opening"), rule["order"].alias("rule"))

    opened = F.filter(F.element_at(rules, F.element_at(words, place + 1)), lambda r: F.startswith(ahead, r["opening"]))
    return F.filter(F.transform(opened, hit), lambda h: h["words"] > 0)


def _better(a: Column, b: Column) -> Column:
    """Whether detection ``a`` covers ``b`` and comes first: by priority, then length, then order of the rules."""
    covers = (a["start"] <= b["start"]) & (a["start"] + a["words"] >= b["start"] + b["words"])
    same = a["words"] == b["words"]
    return covers & (
        (a["priority"] > b["priority"])
        | ((a["priority"] == b["priority"]) & ((a["words"] > b["words"]) | (same & (a["rule"] < b["rule"]))))
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` and its ``detections`` in order of place.

    Words are runs of letters, digits and non-ASCII characters of the
    lower-case text; NULL has none. A detection has ``start`` (in words, from
    0), ``words``, ``priority``, ``label``, ``opening``, ``rule`` and
    ``kept``, which is false for one that a better detection covers.
    """
    table = _literal(rules or license_rules())
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(docs[text], F.lit(""))), _NO_WORD, " "))
    rows = docs.select(docs[doc_id].alias("doc_id"), plain.alias("plain"))
    marked = F.lit(False)
    for keyword in KEYWORDS:
        marked = marked | F.contains("plain", F.lit(keyword))
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    words = F.when(marked, F.split("plain", " "))
    rows = rows.select("doc_id", F.when(F.col("plain") == "", 0).otherwise(spaces + 1).cast("bigint").alias("n_words"), words.alias("words"))
    first = F.array(*[F.lit(w) for w in sorted({r.opening.split()[0] for r in rules or license_rules()})])
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(first, w), i)), lambda i: i.isNotNull())
    rows = rows.select("doc_id", "n_words", "words", places.alias("places"))
    by_place = F.filter(F.transform("places", lambda p: _hits_at(F.col("words"), p, table)), lambda hits: F.size(hits) > 0)
    rows = rows.select("doc_id", "n_words", by_place.cast(f"array<{_HITS}>").alias("hits"))

    def judged(hits: Column, k: Column) -> Column:
        # Openings stand at different words, so whatever covers a detection is among the last MAX_WORDS places.
        near = F.flatten(F.slice("hits", F.greatest(k - MAX_WORDS + 2, F.lit(1)), F.least(k + 1, F.lit(MAX_WORDS))))
        return F.transform(hits, lambda h: h.withField("kept", ~F.exists(near, lambda other: _better(other, h))))

    return rows.select("doc_id", "n_words", F.coalesce(F.flatten(F.transform("hits", judged)), F.array()).alias("detections"))
