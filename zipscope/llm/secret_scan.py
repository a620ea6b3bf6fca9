"""Secrets in texts: plain credential patterns, and weaker parts linked to each other.

Credentials come in parts: an identifier, a secret, an endpoint. A login name, an opaque
token or a web address alone means nothing, so these are reported only where a part that
completes them stands within the same scope. The link is an interval join on bins as wide
as a scope, with the parts that reach into a bin reduced to their first start and last end
beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipscope.llm.tables import stored


@dataclass(frozen=True)
class Pattern:
    """A kind of span: its expression, the shortest accepted group, and which part of a credential it is.

    ``needs`` names the parts of which one has to stand near; none: reported in any case.
    """

    kind: str
    expression: str
    group: int
    shortest: int
    part: str
    needs: tuple[str, ...] = ()


_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    Pattern("assign", r"(?i)(password|passwd|secret|token|api_?key)" + _VALUE, 2, 6, "secret"),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
    Pattern("login", r"(?i)(user_?name|user_?id|client_?id|account_?id|login)" + _VALUE, 2, 3, "identifier", ("secret",)),
    Pattern("opaque", r"(?<![A-Za-z0-9+/_-])(?=[a-zA-Z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}", 0, 32, "secret", ("identifier",)),
    Pattern("endpoint", r"https?://[A-Za-z0-9._~:/?#@!&=%+-]+", 0, 10, "endpoint", ("secret", "identifier")),
)


def _found(text: Column, p: Pattern) -> Column:
    """Each match of a pattern in order: characters since the match before, its own length, and whether it counts."""
    between = F.split(text, p.expression, -1)
    whole = F.regexp_extract_all(text, F.lit(p.expression), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(p.expression), F.lit(p.group)) if p.group else whole
    spans = F.zip_with(F.arrays_zip(whole.alias("whole"), group.alias("part")), F.slice(between, 1, F.size(between) - 1), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"), (F.length(m["part"]) >= p.shortest).alias("counts")))
    return F.when(F.size(between) > 1, spans)


def _numbered(matches: Column, kind: int) -> Column:
    return F.transform(F.coalesce(matches, F.array()), lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"), m["size"].alias("size"), m["counts"].alias("counts")))


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def scan_secrets(docs: DataFrame, scope: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secret spans of every whole text; one row per row of ``docs``.

    Columns: the id; n_assign, n_access, n_hex; base_sha256 over those three kinds; and spans,
    all as ``kind:start:end`` in order of start, comma-joined. Places count code points, the end
    is exclusive. Null and empty texts have no spans.
    ``scope``: most characters between the end of a part and the start of one that completes it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *[_found(text, p).alias(p.kind) for p in PATTERNS])
    matches = stored(matches, "secret-matches")  # the only pass over the texts; it also fixes the row numbers

    some = F.coalesce(*[F.col(p.kind) for p in PATTERNS]).isNotNull()
    kinds = [_numbered(F.col(p.kind), k) for k, p in enumerate(PATTERNS)]
    each = matches.where(some).select("row", F.posexplode(F.concat(*kinds)).alias("nth", "m")).select("row", "nth", "m.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    spans = each.withColumn("end", end).where("counts").select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    spans = stored(spans, "secret-spans")

    of = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("kind") + 1)
    weak = F.col("kind").isin([k for k, p in enumerate(PATTERNS) if p.needs])
    bins = lambda first, last: F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))
    placed = spans.select("row", "start", "end", of([p.part for p in PATTERNS]).alias("part"), bins(F.col("start"), F.col("end")).alias("bin"))
    parts = placed.groupBy("row", "bin", "part").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    needs = F.element_at(F.array(*[F.array(*[F.lit(x) for x in p.needs]).cast("array<string>") for p in PATTERNS]), F.col("kind") + 1)
    sought = spans.where(weak).withColumn("bin", bins(F.col("start") - scope, F.col("end") + scope)).withColumn("part", F.explode(needs))
    near = (F.col("first") <= F.col("end") + scope) & (F.col("last") >= F.col("start") - scope)
    linked = sought.join(parts, ["row", "bin", "part"]).where(near).select("row", "kind", "start", "end").distinct()

    entry = F.struct("start", "kind", F.concat_ws(":", of([p.kind for p in PATTERNS]), F.col("start"), F.col("end")).alias("text"))
    reported = spans.where(~weak).unionByName(linked).groupBy("row").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    joined = matches.select("row", "id").join(reported, "row", "left").withColumn("found", F.coalesce("found", F.array().cast(reported.schema["found"].dataType)))
    names = lambda found: F.array_join(F.transform(found, lambda s: s["text"]), ",")
    base = [k for k, p in enumerate(PATTERNS) if not p.needs]
    counts = [_count(F.col("found"), k).alias(f"n_{PATTERNS[k].kind}") for k in base]
    digest = F.sha2(names(F.filter("found", lambda s: s["kind"].isin(base))), 256)
    return joined.select(F.col("id").alias(id_col), *counts, digest.alias("base_sha256"), names(F.col("found")).alias("spans"))
