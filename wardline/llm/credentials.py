"""Find secrets, and link the parts of credentials that only together give access.

Some strings are secrets by their form alone and are always reported.  Others are weak:
a login name, a bare 40-character key or a service address mean little alone.  A weak
string is reported only if its complement lies within the same scope, a stretch of
``REACH`` characters: an identifier needs a secret, a bare key needs an identifier and
an endpoint needs both.

Everything is built from Spark SQL functions.  No pairs of parts are made: parts are
summed up per stretch of text and role first, so a text full of keys costs no more than
its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import written
from wardline.session import new_work_dir

REACH = 400

#: kind, role, pattern, group whose length counts, its least length
STRONG = (
    ("assign", "secret",
     r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", "secret", r"[0-9a-f]{16,}", 0, 16),
)
WEAK = (
    ("login", "identifier",
     r"""(?i)\b(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""", 2, 3),
    ("key", "secret", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", "endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 10),
)
KINDS = STRONG + WEAK

#: Roles that must lie in scope for a weak string of a role to count.
COMPLEMENT = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}


def _matches(number: int) -> Column:
    """All matches of a kind with the text before each; null where there are none.

    The text between the matches gives their places, which SQL does not return.
    """
    pattern = F.lit(KINDS[number][2])
    return F.when(F.rlike("text", pattern), F.struct(
        F.lit(number).alias("kind"),
        F.transform(F.split("text", pattern, -1), F.length).alias("gaps"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("found")))


def _spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``kind``, ``start`` and ``end`` of every match that is long enough."""
    matches = docs.select("doc_id", "row_key", F.explode(F.array(*map(_matches, range(len(KINDS))))).alias("m"))
    parts = (matches.where("m is not null")
             .select("doc_id", "row_key", "m.kind", F.posexplode(F.arrays_zip("m.gaps", "m.found")).alias("i", "part"))
             .select("doc_id", "row_key", "kind", "i", F.col("part.gaps").alias("gap"), F.col("part.found").alias("found"))
             .distinct())
    before = Window.partitionBy("doc_id", "row_key", "kind").orderBy("i")
    size = F.length("found")
    counted = reduce(lambda rest, k: F.when(F.col("kind") == k, F.length(F.regexp_extract(
        "found", KINDS[k][2], KINDS[k][3])) >= KINDS[k][4]).otherwise(rest),
        [k for k, kind in enumerate(KINDS) if kind[3]], F.lit(True))
    least = F.element_at(F.array(*(F.lit(k[4]) for k in KINDS)), F.col("kind") + 1)
    return (parts.withColumn("end", F.sum(F.col("gap") + F.coalesce(size, F.lit(0))).over(before))
            .where(F.col("found").isNotNull() & counted & (size >= least))
            .select("doc_id", "row_key", "kind", (F.col("end") - size).alias("start"), "end"))


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans with all complementary roles in scope."""
    role = F.element_at(F.array(*(F.lit(k[1]) for k in KINDS)), F.col("kind") + 1)
    spans = spans.withColumn("role", role).withColumn("stretch", F.floor(F.col("start") / REACH))
    present = (spans.groupBy("row_key", "stretch", F.col("role").alias("other"))
               .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    weak = (spans.where(F.col("kind") >= len(STRONG))
            .select("*", F.explode(F.array(*(F.col("stretch") + d for d in (-1, 0, 1)))).alias("near")))
    in_scope = F.least(F.abs(F.col("first") - F.col("start")), F.abs(F.col("last") - F.col("start"))) <= REACH
    same = F.col("near") == F.col("stretch")
    met = (weak.join(present.withColumnRenamed("stretch", "near"), ["row_key", "near"])
           .where(same | in_scope)
           .groupBy("doc_id", "row_key", "kind", "start", "end", "role").agg(F.collect_set("other").alias("others")))
    needed = reduce(lambda rest, r: F.when(F.col("role") == r, F.array(*map(F.lit, COMPLEMENT[r]))).otherwise(rest),
                    COMPLEMENT, F.array(F.lit("")))
    return met.where(F.size(F.array_except(needed, "others")) == 0).select("doc_id", "row_key", "kind", "start", "end")


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets, places in code points, ends exclusive.

    Returns ``doc_id``, counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256``
    (of the strong spans as ``kind:start:end``, ordered by start, then kind) and
    ``spans``, which adds the linked weak ones.  A null or clean text has counts of
    zero and empty spans.  Repeated rows give equal rows; null ids are allowed.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    # Written down, so that the texts are searched once for all uses below.
    spans = written(_spans(rows), f"{new_work_dir(docs.sparkSession, 'credentials')}/spans")
    reported = spans.where(F.col("kind") < len(STRONG)).union(_linked(spans))
    by_row = reported.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    found = rows.select("doc_id", "row_key").join(by_row, "row_key", "left").withColumn(
        "all", F.coalesce("all", F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint>>)")))
    counts = [F.expr(f"cast(size(filter(all, s -> s.kind = {k})) as long) as n_{kind[0]}")
              for k, kind in enumerate(STRONG)]
    found = found.withColumn("strong", F.filter("all", lambda s: s["kind"] < len(STRONG)))
    return found.select("doc_id", *counts, F.sha2(_listed("strong"), 256).alias("base_sha256"),
                        _listed("all").alias("spans"))
