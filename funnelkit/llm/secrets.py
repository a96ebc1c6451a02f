"""Finds credentials in texts by their form and by the entropy of their characters.

Patterns find assignments to telling names, access key ids and long hexadecimal
strings.  Other secrets look random: a window slides over every long string of
key characters, and the Shannon entropy of its characters is kept up by adding
the character that enters and taking off the one that leaves.  Hexadecimal
strings have 16 characters to draw from and mixed ones more, so each class has a
threshold of its own.  Strings on an allow-list are passed over; in an assignment
the list is held against the value, not the name.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.sources.tables import source_scan

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: A run of key characters, with a digit and a letter in it.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
#: Universally unique ids, and strings that call themselves examples.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:example|sample|placeholder|dummy)"
#: The name in front of a value: all up to the last "=" that is not padding.
NAME = "^.*=(?=[^=])"
WINDOW = 20
#: Least entropy in bits of some window: hexadecimal strings, all others.
HEX_ENTROPY, MIXED_ENTROPY = 3.0, 3.7
PLACEHOLDER = "[SECRET]"

SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Where the pattern matches, in code points; ``keep`` judges what the given group of a match holds."""
    regex, number = F.lit(pattern), F.lit(KINDS.index(kind))
    # The texts between matches have one more entry than the matches; lengths of both give the places.
    steps = F.zip_with(F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern, -1),
                       lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length")))
    steps = F.zip_with(steps, F.regexp_extract_all(text, regex, F.lit(group)),
                       lambda step, part: F.struct(step["gap"].alias("gap"), step["length"].alias("length"), part.alias("part")))

    def add(found: Column, step: Column) -> Column:
        start = found["at"] + step["gap"]
        end = start + F.coalesce(step["length"], F.lit(0))
        good = step["length"].isNotNull() & (F.coalesce(keep(step["part"]), F.lit(False)) if keep else F.lit(True))
        span = F.array(F.struct(start.alias("start"), number.alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(good, F.concat(found["spans"], span)).otherwise(found["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def greatest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The greatest entropy in bits of ``window`` characters in a row; ``text`` has at least as many, all between "+" and "z"."""
    # n * log2(n) is what a character that occurs n times adds to the sum behind the entropy.
    held = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 1)])
    codes = F.transform(F.slice(F.split(text, ""), 1, F.length(text)), lambda c: F.ascii(c) - ord("+"))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), 1, F.length(text))
    steps = F.zip_with(codes, leaving, lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        more, less = F.get(counts, enters), F.get(counts, leaves)
        gain = F.get(held, more + 1) - F.get(held, more)
        loss = F.when(leaves >= 0, F.get(held, less) - F.get(held, less - 1)).otherwise(0.0)
        now = F.when(enters == leaves, state["sum"]).otherwise(state["sum"] + gain - loss)
        moved = F.when(enters == leaves, counts).otherwise(
            F.transform(counts, lambda n, k: F.when(k == enters, n + 1).when(k == leaves, n - 1).otherwise(n)))
        return F.struct(moved.alias("counts"), now.alias("sum"), (state["seen"] + 1).alias("seen"),
                        F.when(state["seen"] >= window - 1, F.least(state["least"], now)).otherwise(state["least"]).alias("least"))

    none = F.struct(F.array_repeat(F.lit(0), ord("z") - ord("+") + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"),
                    F.lit(window * log2(window)).alias("least"))
    return F.aggregate(steps, none, slide, lambda s: F.lit(log2(window)) - s["least"] / window)


def looks_random(text: Column) -> Column:
    """True for a string whose characters are spread like a random key's and that the allow-list doesn't name."""
    least = F.when(text.rlike("^[0-9a-fA-F]+$"), HEX_ENTROPY).otherwise(MIXED_ENTROPY)
    return ~F.regexp_replace(text, NAME, "").rlike(ALLOWED) & (greatest_entropy(text) >= least)


def find_secrets(text: Column | str) -> Column:
    """All spans (start, kind, end) of secrets in order of start and kind.

    Places count code points from 0 and ``end`` lies behind the span; ``kind`` is
    a place in ``KINDS``.  Spans of different kinds may overlap.  Null and empty
    texts have none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.concat(
        _spans(text, ASSIGN, "assign", lambda value: F.length(value) >= 12, group=2),
        _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"), _spans(text, CANDIDATE, "entropy", looks_random)))


def redact(text: Column | str, spans: Column | str, placeholder: str = PLACEHOLDER) -> Column:
    """The text with a placeholder for each stretch that spans cover; a text without spans stays as it is."""
    text, spans = (F.col(x) if isinstance(x, str) else x for x in (text, spans))

    def cover(done: Column, span: Column) -> Column:
        between = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        apart = (span["start"] >= done["at"]) & ((span["start"] > done["at"]) | (done["at"] == 0))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["text"], between, F.lit(placeholder))).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, cover, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The same rows, with secrets in ``text`` replaced; no row is dropped."""
    spanned = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), find_secrets("text").alias("spans"))
    return spanned.select(*[redact("doc.text", "spans").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each form, where they stand, and a digest of those found by form."""
    docs = source_scan(spark, tables_dir, "documents")
    entropy = KINDS.index("entropy")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return (docs.select("doc_id", find_secrets("text").alias("spans"))
            .select("doc_id", number("assign"), number("access"), number("hex"),
                    F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < entropy)), 256).alias("base_sha256"),
                    _listed(F.col("spans")).alias("spans")))
