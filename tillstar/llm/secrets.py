"""Find credentials in texts through a trigram index.

Every rule is a regular expression. Its mandatory trigrams form a Boolean
query over an inverted index (trigram to document ids); only documents in the
intersected postings are searched with the expression. A rule without
mandatory trigrams searches every text. All steps are SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.frames import table
from tillstar.llm.trigrams import required_trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Assignments are matched greedily and then dropped if the value is short. For
# the other two, the length is part of the expression, which finds the same.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
# Appending to an array copies it, so the matches of a text are placed in runs
# of so many, each from the sum of the lengths before it.
RUN = 200


def postings(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Inverted index (trigram, doc_id) of ``trigrams`` over whole lower-cased texts."""
    low = F.lower(F.col(text))
    held = [F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]
    return (
        docs.select(F.col(doc_id).alias("doc_id"), low.alias("low"))
        .select("doc_id", F.explode(F.array_compact(F.array(*held))).alias("trigram"))
        .distinct()
    )


def candidates(docs: DataFrame, rules=RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document's postings meet."""
    spark, queries = docs.sparkSession, []
    for rule in rules:
        for n, wanted in enumerate(required_trigrams(rule.pattern) or []):
            queries += [(rule.kind, n, len(wanted), t) for t in sorted(wanted)]
    terms = spark.createDataFrame(queries, "kind string, alternative int, wanted int, trigram string")
    index = postings(docs, sorted({q[3] for q in queries}), doc_id, text)
    # The terms come from the rules alone, so their size is fixed.
    met = index.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "alternative", "wanted").count()
    return met.where(F.col("count") == F.col("wanted")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(values: Column) -> Column:
    """An array that is not empty, cut into runs of ``RUN`` values."""
    places = F.sequence(F.lit(1), F.size(values), F.lit(RUN))
    return F.transform(places, lambda k: F.slice(values, k, F.lit(RUN)))


def _spans(text: Column, rule: Rule, order: int) -> tuple[Column, Column]:
    """Matches of a rule, and the spans made from them; positions count code points.

    The texts between the matches give the positions.
    """
    found_by = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    value = "value" if rule.group else "whole"
    parts = [found_by(0).alias("whole")] + ([found_by(rule.group).alias("value")] if rule.group else [])
    matches = F.arrays_zip(*parts)

    def spans(found: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
        lengths = F.zip_with(
            gaps,
            found,
            lambda gap, m: F.struct(
                F.length(gap).alias("gap"),
                F.length(m["whole"]).alias("own"),
                F.length(m[value]).alias("value"),
            ),
        )
        none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")

        def add(state, m):
            begin = state["at"] + m["gap"]
            end = begin + m["own"]
            span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            kept = F.when(m["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), kept.alias("spans"))

        def placed(runs):
            length = lambda run: F.aggregate(run, F.lit(0), lambda n, m: n + m["gap"] + m["own"])
            starts = F.aggregate(runs, F.array(F.lit(0)), lambda at, run: F.concat(at, F.array(F.element_at(at, -1) + length(run))))
            start = lambda at: F.struct(at.alias("at"), none.alias("spans"))
            first = F.slice(starts, F.lit(1), F.size(runs))
            return F.flatten(F.zip_with(runs, first, lambda run, at: F.aggregate(run, start(at), add)["spans"]))

        return F.when(F.size(found) > 0, _with(_with(lengths, _runs), placed)).otherwise(none)

    return matches, spans


def find_secrets(docs: DataFrame, rules=RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans): one row per row of ``docs``, with all secrets in its whole text.

    Spans are structs of start, kind_order, end and kind, by start; positions
    count code points and ends are exclusive. Null texts are empty. Rows with
    a null or repeated id are searched like any other.
    """
    found = candidates(docs, rules, doc_id, text)
    rows = (
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .alias("d")
        .join(found.alias("c"), F.expr("d.doc_id <=> c.doc_id"), "left")
        .select("d.doc_id", "text", F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"))
    )
    made, steps = {}, {}
    for order, rule in enumerate(rules):
        matches, steps[f"m{order}"] = _spans(F.col("text"), rule, order)
        if required_trigrams(rule.pattern):
            matches = F.when(F.array_contains("kinds", rule.kind), matches)
        made[f"m{order}"] = matches
    rows = rows.withColumns(made)
    spans = [F.coalesce(make(F.col(m)), F.array()) for m, make in steps.items()]
    return rows.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind_order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
