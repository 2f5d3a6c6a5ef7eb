"""Secrets in text: a trigram index names candidates, then patterns confirm.

Every rule is a regular expression. From each one follows a Boolean query over
trigrams: any text it matches must hold all trigrams of at least one of a few
literal strings. The postings of those trigrams (trigram -> documents) are
intersected to name the candidates of a rule, and only those are searched with
the expression itself. A rule without mandatory trigrams searches every text.

Null text counts as empty. Rows may repeat ids or have none: the index only
narrows the search, so each row is judged by its own text. Everything is built
from DataFrame functions; positions count code points, ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``shortest``
    are dropped."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    any_case: bool = False

    @property
    def java(self) -> str:
        return ("(?i)" if self.any_case else "") + self.pattern


# Runs of a class are matched whole, so a least length can stand in the pattern.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# What may stand between the lines of a key: also quotes, marks of a cited mail, written-out line ends.
_BREAK = r"""(?:[\s"'+,>#*]|\\[nrt])*+"""
# A key reaches to its END line. Where that is missing, it reaches over header
# fields and long runs of base64 to a short run that is padded or ends a line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|"
    rf"(?:{_BREAK}(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9/+]{{16,}}+=*+)*+"
    rf"""(?:{_BREAK}[A-Za-z0-9/+]{{1,15}}(?:=++|(?![^\r\n"'\\])))?)"""
)
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

# Most literal strings that a part of a pattern is written out as.
MOST_STRINGS = 64


def _strings(item) -> set[str] | None:
    """All strings that one item of a parsed pattern matches, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 2:
        once = _joined(value[2])
        return once and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all of at least one set.
    Empty if the pattern guarantees none."""
    runs: list[set[str]] = [{""}]
    for item in parser.parse(pattern):
        more = _strings(item)
        if more is None:
            runs.append({""})
        elif len(runs[-1]) * len(more) > MOST_STRINGS:
            runs.append(more)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in more}
    best = max(runs, key=lambda run: min(map(len, run)))
    sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in best}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row (trigram, doc_id) for each of these trigrams in a text."""
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(text.contains(t), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document satisfies."""
    terms = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) for t in sorted(s)]
    if not terms:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    # As many rows as the rules have trigrams, whatever the data.
    query = docs.sparkSession.createDataFrame(terms, "kind string, part int, trigram string, wanted int")
    return (
        postings(docs, sorted({t for _, _, t, _ in terms}))
        .join(F.broadcast(query), "trigram")
        .groupBy("doc_id", "kind", "part", "wanted").agg(F.collect_set("trigram").alias("held"))
        .where(F.size("held") == F.col("wanted"))
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where a rule matches. Splitting by the pattern gives the text between
    the matches, so running sums of lengths give the positions."""
    pattern = F.lit(rule.java)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.java, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    kind = "array<struct<start:int,rank:int,kind:string,end:int>>"

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), (start + x["size"]).alias("end"))).cast(kind)
        return F.struct(
            (start + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x["value"] >= rule.shortest, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: all spans (start, rank, kind, end) by start, then in
    the rules' order. Other columns stay; one named ``secrets`` is replaced."""
    columns = [c for c in docs.columns if c != "secrets"]
    named = candidates(docs.select("doc_id", "text"), rules).select(F.col("doc_id").alias("_found_id"), F.col("kinds").alias("_kinds"))
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = []
    for n, rule in enumerate(rules):
        search = text.rlike(rule.java)
        if trigram_query(rule.pattern):
            search = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & search
        spans.append(F.when(search, _spans(text, rule, n)).otherwise(none))
    joined = docs.join(named, docs["doc_id"].eqNullSafe(named["_found_id"]), "left")
    return joined.select(*(docs[c] for c in columns), F.array_sort(F.concat(*spans)).alias("secrets"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of base secrets of each kind, a digest of their
    positions, and all spans as ``kind:start:end``."""
    found = find_secrets(docs.select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = (F.size(F.array_remove(kinds, r.kind)) for r in BASE_RULES)
    return found.select(
        "doc_id", *((F.size("secrets") - n).cast("long").alias(f"n_{r.kind}") for r, n in zip(BASE_RULES, counts, strict=True)),
        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"),
    )


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same documents with every secret replaced by ``mark``; texts
    without secrets, null included, stay as they are. Other columns pass
    through whatever their names."""
    text, others = F.col("text"), [c for c in docs.columns if c not in ("doc_id", "text")]
    whole = docs.select("doc_id", "text", F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("others"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"]).alias("text"),
        )

    rest = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    clean = find_secrets(whole).withColumn("text", F.when(F.size("secrets") > 0, rest).otherwise(text))
    return clean.select(*(F.col("others")[c].alias(c) if c in others else c for c in docs.columns))
