"""Personal data in texts, found by fixed forms and by the words that precede them.

E-mail and IP addresses, card and phone numbers have forms of their own; they
are the seeds.  The words in front of seeds induce patterns.  A pattern is
trusted when most of the identifiers that follow it are known, an identifier
becomes known when trusted patterns precede it, and a few rounds of this find
identifiers whose form alone says nothing.  Everything is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.session import materialize

# Matches and their order are those of the plain forms in the comments.  Possessive
# quantifiers and the conditions on the character before keep long runs linear.
FORMS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
# Short codes of letters and digits that may name a person or an account.
IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z]{0,8}+-?[0-9](?:[./-]?[A-Za-z0-9]){4,30}+(?![A-Za-z0-9])"
ROUNDS, SUPPORT, TRUST = 3, 5, 0.8
PORTION = 200
FOUND = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def pieces(text: Column, form: str) -> Column:
    """The text cut at the matches of a form: each match with what stands before it, and the rest."""
    return F.arrays_zip(F.split(text, form, -1).alias("between"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"))


def portions(items: str | Column) -> Column:
    """An array in portions of PORTION items, so that gathering results item by item stays quick in long texts."""
    count = F.ceil(F.size(items) / PORTION).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda k: F.slice(items, (k - 1) * PORTION + 1, F.lit(PORTION)))


def matches(cut: str) -> Column:
    """All matches in a text cut by ``pieces``: first and past-the-end character, text, and the two words before."""
    before = lambda x: F.lower(F.regexp_extract(F.right(x, F.lit(64)), r"((?:\S+\s+)?\S+)\s*$", 1))
    size = lambda x: F.char_length(x["between"]) + F.coalesce(F.char_length(x["value"]), F.lit(0))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.char_length(x["between"])
        end = start + F.char_length(x["value"])
        new = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before(x["between"]).alias("before"))
        return F.when(x["value"].isNull(), seen).otherwise(F.struct(end.alias("at"), F.concat(seen["found"], F.array(new)).alias("found")))

    def add_portion(seen: Column, some: Column) -> Column:
        found = F.aggregate(some, F.struct(seen["at"].alias("at"), F.array().cast(FOUND).alias("found")), add, lambda inner: inner["found"])
        at = seen["at"] + F.aggregate(some, F.lit(0).cast("long"), lambda n, x: n + size(x))
        return F.struct(at.alias("at"), F.concat(seen["found"], F.array(found)).alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{FOUND}>").alias("found"))
    return F.aggregate(portions(cut), start, add_portion, lambda seen: F.flatten(seen["found"]))


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the form is a real one: part sizes, digit counts and the card's check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), lambda part: small(F.regexp_replace(part, "^0+", "")))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def mentions(documents: DataFrame) -> DataFrame:
    """The rows, whose columns do not begin with an underscore, with ``row`` (a key), ``base`` (matches of all forms with ``kind``) and ``other`` (identifier-like codes)."""
    text = F.coalesce("text", F.lit(""))
    forms = {**FORMS, "other": IDENTIFIER}
    found = documents.select("*", *(pieces(text, form).alias(f"_{kind}") for kind, form in forms.items()))
    found = found.select(*documents.columns, *(matches(f"_{kind}").alias(f"_{kind}") for kind in forms))
    named = lambda kind, n: F.transform(
        F.filter(f"_{kind}", lambda m: valid(kind, m["value"])),
        lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")),
    )
    found = found.withColumn("_base", F.array_sort(F.concat(*(named(kind, n) for n, kind in enumerate(KINDS)))))
    # Codes are compared with the matches of those portions alone that they can overlap.
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    reach = F.transform(portions("_base"), lambda some: F.struct(some[0]["start"].alias("start"), F.array_max(F.transform(some, lambda m: m["end"])).alias("end"), some.alias("some")))
    reach = F.when(F.size("_base") > 0, reach).otherwise(F.array())
    apart = lambda parts: lambda m: ~F.exists(parts, lambda part: overlap(part, m) & F.exists(part["some"], lambda b: overlap(b, m)))
    # As the one item of an array, the portions are made once and not again for every code.
    other = F.transform(F.array(F.struct(reach.alias("parts"), F.col("_other").alias("codes"))), lambda x: F.filter(x["codes"], apart(x["parts"])))[0]
    found = found.select(*documents.columns, F.monotonically_increasing_id().alias("_row"), "_base", other.alias("_other"))
    return materialize(found, "mentions")


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """``before`` and ``kind`` of the word patterns that announce personal data.

    A pattern needs ``support`` different known identifiers, and they must be
    the share ``trust`` of all identifiers that follow it.
    """
    base = found.select(F.explode("_base").alias("m")).select("m.before", "m.value", "m.kind")
    other = found.select(F.explode("_other").alias("m")).select("m.before", "m.value", F.lit(None).cast("int").alias("kind"))
    edges = materialize(base.unionByName(other).where("before <> ''").groupBy("before", "value").agg(F.min("kind").alias("kind")), "pattern-graph")
    for step in range(rounds):
        counts = [F.count_if(F.col("kind") == n) for n in range(len(KINDS))]
        most = F.greatest(*counts)
        kind = reduce(lambda rest, n: F.when(counts[n] == most, n).otherwise(rest), reversed(range(len(KINDS))), F.lit(None).cast("int"))
        scored = edges.groupBy("before").agg(most.alias("known"), F.count("*").alias("all"), kind.alias("pattern_kind"))
        good = materialize(scored.where((F.col("known") >= support) & (F.col("known") >= trust * F.col("all"))), "trusted-patterns")
        if step + 1 == rounds:
            break
        # An identifier is as sure as one of its patterns being right.
        doubt = F.sum(F.log(1 - F.least(F.col("known") / F.col("all"), F.lit(0.999))))
        new = edges.where("kind is null").join(good, "before").groupBy("value").agg(F.exp(doubt).alias("doubt"), F.min("pattern_kind").alias("found_kind"))
        new = materialize(new.where(F.col("doubt") <= 1 - trust).select("value", "found_kind"), "found-identifiers")
        if new.isEmpty():
            break
        edges = materialize(edges.join(new, "value", "left").select("before", "value", F.coalesce("kind", "found_kind").alias("kind")), "pattern-graph")
    return good.select("before", F.col("pattern_kind").alias("kind"))


def personal_spans(documents: DataFrame) -> DataFrame:
    """The rows with all their columns, ``_base`` (matches of the fixed forms) and ``_spans`` (those and the ones found by context).

    Spans have ``start``, ``kind`` (place in ``KINDS``) and ``end``, in
    characters, by start and kind.  A null text counts as empty.
    """
    found = mentions(documents)
    codes = found.select("_row", F.explode("_other").alias("m")).select("_row", "m.*")
    more = codes.join(trusted_patterns(found), "before").groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("_more"))
    plain = F.transform("_base", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    spans = F.array_sort(F.concat(plain, F.coalesce("_more", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))))
    return found.join(materialize(more, "found-spans"), "_row", "left").select(*documents.columns, plain.alias("_base"), spans.alias("_spans"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda n: F.element_at(F.array(*map(F.lit, KINDS)), n + 1)
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", name(m["kind"]), m["start"], m["end"])), ",")


def span_report(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, how many matches each form has, a digest of them, and all spans as text."""
    of_kind = lambda n: F.size(F.filter("_base", lambda m: m["kind"] == n)).cast("long")
    counts = [of_kind(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return personal_spans(documents.select("doc_id", "text")).select("doc_id", *counts, F.sha2(span_text("_base"), 256).alias("base_sha256"), span_text("_spans").alias("spans"))


def _replaced(text: Column, spans: str) -> Column:
    """A text with its spans, sorted by start, replaced by their kinds in brackets; overlapping ones by the first's."""
    name = lambda n: F.element_at(F.array(*map(F.lit, KINDS)), n + 1)
    cut = lambda piece, first, end=None: F.substring(piece, F.greatest(first, F.lit(0)).cast("int") + 1, F.lit(2**31 - 1) if end is None else F.greatest(end - first, F.lit(0)).cast("int"))

    def replace(seen: Column, m: Column) -> Column:
        new = F.concat(cut(seen["piece"], seen["at"] - seen["begin"], m["start"] - seen["begin"]), F.lit("["), name(m["kind"]), F.lit("]"))
        parts = F.when(m["start"] < seen["at"], seen["parts"]).otherwise(F.concat(seen["parts"], F.array(new)))
        return F.struct(F.greatest(seen["at"], m["end"]).alias("at"), parts.alias("parts"), seen["begin"].alias("begin"), seen["piece"].alias("piece"))

    def replace_portion(seen: Column, some: Column) -> Column:
        # The text from where the portion before has ended to the end of this one's last span.
        end = F.greatest(seen["at"], F.array_max(F.transform(some, lambda m: m["end"])))
        state = F.struct(seen["at"].alias("at"), F.array().cast("array<string>").alias("parts"), seen["at"].alias("begin"), cut(text, seen["at"], end).alias("piece"))
        part = F.aggregate(some, state, replace, lambda inner: F.array_join(inner["parts"], ""))
        return F.struct(end.alias("at"), F.concat(seen["parts"], F.array(part)).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(portions(spans), start, replace_portion, lambda seen: F.concat(F.array_join(seen["parts"], ""), cut(text, seen["at"])))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redacted(documents: DataFrame) -> DataFrame:
    """The rows with every span of personal data replaced by its kind in brackets; other columns stay, whatever their names."""
    # In one column, the others cannot clash with those of this module.
    rows = documents.select("text", F.struct("*").alias("document"))
    text = _replaced(F.col("text"), "_spans")
    return personal_spans(rows).select(F.col("document").withField("text", text).alias("document")).select("document.*")
