"""Secrets in text: certain ones alone, weak ones only beside the parts that complete them.

Certain finds are an assigned password, secret, token or key of 8 or more characters, an
access identifier and a hexadecimal run of 32 or more characters. Credentials often come in
parts, though: an account name, a key and an address. Each part alone is too common to
report, so an interval join within the text reports

* an account name or an address when a secret stands within ``SCOPE`` characters of it,
* a short assigned secret when an account name, access identifier or address does.

Everything is a column expression on one row, so no text leaves its task. Positions count
code points, and ends are exclusive. A null text is an empty one and has no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "account", "short", "address")
ASSIGNED = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
# A run that is long enough is the same match as a run of any length that is then measured.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
ACCOUNT = (r"""(?:(?i:user(?:_?name|_?id)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?"""
           r"""[A-Za-z0-9+/_.@-]{3,}""")
ADDRESS = r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+|(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?"""
SCOPE = 200
LEAST_ASSIGNED = 8


def _spans(text: Column, matches: Column, pattern: str) -> Column:
    """Start, end and text of the matches: the texts between them give the positions."""
    empty = F.array().cast("array<struct<start:int,stop:int,found:string>>")
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("stop"), pair["match"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(empty)


def _near(span: Column, *others: Column) -> Column:
    """Whether any span of the others lies within the scope of this one."""
    def close(other: Column) -> Column:
        return (other["start"] <= span["stop"] + SCOPE) & (other["stop"] >= span["start"] - SCOPE)
    near = F.exists(others[0], close)
    for more in others[1:]:
        near = near | F.exists(more, close)
    return near


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["stop"].alias("stop")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["stop"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, one array of spans per kind, and all reported spans, kinds numbered."""
    text = F.col("text")
    patterns = {"assigned": ASSIGNED, "access": ACCESS, "hex": HEX, "accounts": ACCOUNT,
                "addresses": ADDRESS}
    rows = documents.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    # One step at a time: an expression used twice is then worked out once.
    rows = rows.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{name}_found")
                              for name, p in patterns.items()])
    rows = rows.select("doc_id", *[_spans(text, F.col(f"{name}_found"), p).alias(name)
                                   for name, p in patterns.items()])

    def is_long(span: Column) -> Column:
        return F.length(F.regexp_extract(span["found"], ASSIGNED, 1)) >= LEAST_ASSIGNED

    rows = rows.select("*", F.filter("assigned", is_long).alias("assign"),
                       F.filter("assigned", lambda s: ~is_long(s)).alias("weak"))
    certain = [F.col("assign"), F.col("hex")]
    linked = {
        "account": F.filter("accounts", lambda s: _near(s, *certain, F.col("weak"))),
        "short": F.filter("weak", lambda s: _near(s, F.col("access"), F.col("accounts"), F.col("addresses"))),
        "address": F.filter("addresses", lambda s: _near(s, *certain)),
    }
    return rows.select("doc_id", "assign", "access", "hex", *[c.alias(k) for k, c in linked.items()])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, their digest and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    spans = {kind: _labelled(kind, F.col(kind)) for kind in KINDS}
    base = F.concat(*[spans[k] for k in KINDS[:3]])
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat(*spans.values())).alias("spans"))
