"""Secret scanning with built-in functions only: known shapes, and random-looking strings.

Three shapes are always reported: values assigned to a secret's name, access key
ids and long lower-case hexadecimal strings.  Further candidates are long runs
of letters, digits and ``+/_=-``.  A window slides over each candidate while the
counts of its characters are updated by the one that enters and the one that
leaves; the Shannon entropy of the fullest window decides, against a threshold
for the candidate's character class.  An allow-list suppresses strings that are
known to be harmless: plain words and numbers, paths, UUIDs, placeholders.

A null text counts as empty and has no spans.  Whole texts are scanned, of any
length; repeated rows are reported each.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.spans import blanked, let, match_spans

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# An equals sign parts a name from its value, or fills up the end of a value.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
LEAST_VALUE = 12

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character classes, tested in order, and the least entropy in bits of a suspicious window.
CLASSES = ((r"\A[0-9A-F]+\z", 3.0), (r"\A[A-Z0-9]+\z", 3.5), (r"\A[a-z0-9]+\z", 3.5), (r"\A.*\z", 3.8))
# Harmless strings: those without a digit or without a letter, UUIDs, placeholders.
ALLOWED = (r"\A[^0-9]*\z", r"\A[^A-Za-z]*\z", r"\A[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z",
           r"(?i)example|placeholder|x{6}|0{8}|12345678")
# Two characters in a row that words and numbers joined by marks never have; other strings are harmless too.
MIXED = r"[a-z][A-Z0-9]|[0-9][A-Za-z]|[A-Z][0-9]|[A-Z]{2}[a-z]"


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits, of any window of characters; 0 for shorter strings."""
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    position = F.create_map(*[F.lit(x) for k, c in enumerate(ALPHABET) for x in (c, k)])
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("best"))

    def slide(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            enters = F.get(codes, i)
            leaves = F.when(i >= window, F.get(codes, i - window)).otherwise(-1)
            n, m = F.get(s["counts"], enters), F.get(s["counts"], leaves)
            change = (F.get(weights, n + 1) - F.get(weights, n)
                      + F.coalesce(F.get(weights, m - 1) - F.get(weights, m), F.lit(0.0)))
            weight = s["weight"] + F.when(enters == leaves, 0.0).otherwise(change)
            counts = F.transform(s["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
            best = F.when(i >= window - 1, F.greatest(s["best"], log2(window) - weight / window)).otherwise(s["best"])
            return F.struct(counts.alias("counts"), weight.alias("weight"), best.alias("best"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["best"])

    return let(F.transform(F.split(text, ""), lambda c: F.element_at(position, c)), slide)


def _suspicious(text: Column) -> Column:
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(text.rlike(pattern), bits).otherwise(threshold)
    allowed = ~text.rlike(MIXED)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(text) >= threshold)


def _labelled(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the spans ``(start, kind, end)`` by start and kind; ``kind`` indexes ``KINDS``."""
    text = F.col("text")
    none = F.array().cast("array<struct<start:int,end:int,part:string>>")
    spans = lambda pattern, may, group=0: F.when(may, match_spans(text, pattern, group)).otherwise(none)
    shapes = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.filter(spans(ASSIGN, text.contains("=") | text.contains(":"), 1), lambda s: F.char_length(s["part"]) >= LEAST_VALUE).alias("assign"),
        spans(ACCESS, text.contains("AKIA")).alias("access"),
        spans(HEX, text.rlike(HEX)).alias("hex"))
    rest = shapes
    for name, pattern, group, least in (("assign", ASSIGN, 1, LEAST_VALUE), ("access", ACCESS, 0, 0), ("hex", HEX, 0, 0)):
        rest = rest.withColumn("text", F.when(F.size(name) > 0, blanked(text, pattern, group, least)).otherwise(text))
    others = F.filter(spans(CANDIDATE, text.rlike(CANDIDATE)), lambda c: _suspicious(c["part"]))
    base = F.concat(*[_labelled(F.col(k), i) for i, k in enumerate(KINDS[:3])])
    return rest.select("doc_id", F.array_sort(F.concat(base, _labelled(others, 3))).alias("found"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per shape, a digest of the spans of the three shapes, and all spans as text."""
    base = F.filter("found", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
