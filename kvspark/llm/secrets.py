"""Secret scans: regex rules over whole texts, narrowed by a trigram index.

Each rule's regex implies a Boolean query over trigrams: for a literal part to
match, all its trigrams must occur in the text.  The index lists, for each
trigram that some query names, the documents that hold it.  Intersecting
these lists gives a rule's candidates, and only they are searched with the
regex.  A rule whose regex implies no trigram searches every text.

Documents stand in the lists as hashes of their keys, and the candidates reach
the texts as a filter of bounded size, so no text is shuffled.  A document
that passes by chance is searched in vain, and none is missed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.workspace import read_table

#: A trigram query: every clause must hold, and a clause holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its regex, and the least length of one of its groups."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of this class is matched whole or not at all, so the length can stand in the regex.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Further kinds that are found beside the rules above.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: Documents whose lists are intersected together, about.
BLOCK_DOCUMENTS = 1 << 17
#: Rows of the candidate filter, each of 64 bits a rule; it is broadcast, so this bounds its size.
FILTER_ROWS = 1 << 18

_PART = re.compile(r"\(\?i\)|\((?P<group>[^()]*)\)|(?P<set>\[[^\]]*\])|\\x(?P<hex>[0-9A-Fa-f]{2})|\\(?P<escaped>.)|(?P<plain>.)")
_REPEAT = re.compile(r"[?*+]|\{(\d+),?\d*\}")


def trigram_query(regex: str) -> Query:
    """The trigrams that any match of ``regex`` must hold, in lower case; empty if there are none.

    Literals, optional literals, small sets and groups of literal alternatives
    are followed; anything else ends a literal part.
    """
    clauses: Query = []

    def close(texts: set[str]) -> None:
        if all(len(t) >= 3 for t in texts):
            clauses.append([frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in sorted(texts)])

    at, texts = 0, {""}
    while at < len(regex):
        part = _PART.match(regex, at)
        at = part.end()
        if part[0] == "(?i)":
            continue
        options: set[str] | None = None
        if part["group"] is not None and re.fullmatch(r"[\w|?-]*", part["group"]):
            options = set()
            for choice in part["group"].split("|"):
                options |= {"".join(x) for x in product(*((c[0], "") if c.endswith("?") else (c,) for c in re.findall(r"[^?]\??", choice)))}
        elif part["set"] and re.fullmatch(r"\[\w{1,8}\]", part["set"]):
            options = set(part["set"][1:-1])
        elif part["plain"] and part["plain"] not in ".^$|":
            options = {part["plain"]}
        elif part["hex"] or part["escaped"] and not part["escaped"].isalnum():
            options = {chr(int(part["hex"], 16)) if part["hex"] else part["escaped"]}
        if repeat := _REPEAT.match(regex, at):
            at = repeat.end()
            if repeat[0] == "?" and options:
                options = options | {""}
            else:
                options = None
        if options is None or len(options) * len(texts) > 64:
            close(texts)
            texts = {""}
        else:
            texts = {a + b.lower() for a in texts for b in options}
    close(texts)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``block, trigram, docs``: the hashed keys of all documents that hold a trigram, in any letter case.

    The documents are dealt out to blocks by their hashes, so no list grows
    with the number of documents.
    """
    blocks = max(1, math.ceil(docs.count() / BLOCK_DOCUMENTS))
    lower = docs.select(F.xxhash64(key).alias("doc"), F.lower(text).alias("__lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("__lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    rows = lower.select(F.explode(held).alias("trigram"), "doc")
    return rows.groupBy(F.pmod("doc", F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("doc").alias("docs"))


def _matching(query: Query, lists: Column) -> Column:
    """The documents for which ``query`` holds, from a map of each trigram to its list."""
    of = lambda gram: F.coalesce(lists[gram], F.array().cast("array<bigint>"))
    every = lambda grams: reduce(F.array_intersect, map(of, sorted(grams)))
    return reduce(F.array_intersect, (reduce(F.array_union, map(every, clause)) for clause in query))


def _filter_row(doc: Column) -> Column:
    return F.pmod(doc, F.lit(FILTER_ROWS))


def _filter_bit(doc: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(doc, 32), F.lit(64)).cast("int"))


def candidate_filter(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """``__row, __bits0, ...``: a Bloom filter of each query's documents, found by intersecting the lists of each block."""
    lists = index.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias("lists"))
    found = F.array(*(F.struct(F.lit(i).alias("rule"), _matching(q, F.col("lists")).alias("docs")) for i, q in queries.items()))
    rows = lists.select(F.inline(found)).select("rule", F.explode("docs").alias("doc"))
    bits = (F.bit_or(F.when(F.col("rule") == i, _filter_bit(F.col("doc")))).alias(f"__bits{i}") for i in queries)
    return rows.groupBy(_filter_row(F.col("doc")).alias("__row")).agg(*bits)


def _spans(rule: Rule, order: int, text: Column, found: Column, measured: Column) -> Column:
    """The matches as ``start, order, end`` in code points, from the lengths of matches and of the text between."""
    pairs = F.arrays_zip(found.alias("found"), measured.alias("measured"), F.slice(F.split(text, rule.regex, -1), 1, F.size(found)).alias("gap"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))
        more = F.when(F.length(x["measured"]) >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, begin, step, lambda done: done["spans"])).otherwise(empty)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key`` with ``secrets``, the spans found as ``start, kind, end`` in text order.

    Starts and ends count code points, and an end is exclusive.  Spans of one
    kind never overlap.  A null text has none.  Rows that share a key are
    searched each on its own.
    """
    queries = [trigram_query(r.regex) for r in rules]
    trigrams = sorted({g for q in queries for clause in q for grams in clause for g in grams})
    source = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    if trigrams:
        candidates = candidate_filter(trigram_index(source, trigrams, key, "__text"), {i: q for i, q in enumerate(queries) if q})
        source = source.join(F.broadcast(candidates), _filter_row(F.xxhash64(key)) == F.col("__row"), "left")

    none = F.array().cast("array<string>")
    matches = []
    for i, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        for name, group in (("found", 0), ("measured", rule.group)):
            hits = F.regexp_extract_all("__text", F.lit(rule.regex), F.lit(group))
            matches.append((F.when(F.col(f"__bits{i}").bitwiseAND(_filter_bit(F.xxhash64(key))) != 0, hits).otherwise(none) if query else hits).alias(f"__{name}{i}"))
    found = source.select(key, "__text", *matches)
    spans = found.select(
        key, F.array_sort(F.concat(*(_spans(r, i, F.col("__text"), F.col(f"__found{i}"), F.col(f"__measured{i}")) for i, r in enumerate(rules)))).alias("spans")
    )
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return spans.select(
        key, F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["order"]).alias("kind"), s["end"].alias("end"))).alias("secrets")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind, all spans, and a digest of the spans of the basic kinds, for every document."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, RULES + MORE_RULES)
    basic = [r.kind for r in RULES]
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(joined(of(*basic)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
