"""Personal data in texts: fixed forms first, then identifiers that stand where those stand.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their
form.  They seed a search by context: the words around them are patterns, patterns
and the identifiers they surround form a graph, and trust flows over it in rounds.
A pattern is trusted by the share of its identifiers that are trusted, an
identifier by the patterns around it.  What trusted patterns surround and no fixed
form covers is reported as an ``identifier``.

All of it runs as DataFrame and SQL functions.  Patterns that could backtrack use
possessive quantifiers, which match the same text in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.storage import stored

_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
_LOCAL, _HOST, _TOKEN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]", "[A-Za-z0-9._%+@-]"


def _digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


# For each kind: its form, and what a match must fulfil besides.
FORMS = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++", lambda v: F.lit(True)),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": (
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])",
        lambda v: F.call_function("luhn_check", _digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15)),
}
# What is written as one token of five or more characters, three of them digits, may be an identifier.
TOKEN = rf"(?<!{_TOKEN})(?=(?:[A-Za-z._%+@-]*+[0-9]){{3}}){_TOKEN}{{5,}}+"
NEARBY = 60
SPAN = ("start", "end", "value", "before", "after")
SPANS = "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string>>"
PLAIN_SPANS = "array<struct<kind: string, start: int, end: int>>"


def matches(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``: ``start``, ``end`` (characters, end exclusive), ``value``, and some text ``before`` and ``after``.

    The text is split at its matches, so a running sum of lengths gives each position.
    """

    def placed(m: Column) -> Column:
        value, gap = m["value"], m["gap"]
        ends = F.aggregate(
            F.sequence(F.lit(1), F.size(value)),
            F.array(F.lit(0)),
            lambda found, i: F.array_append(found, F.element_at(found, -1) + F.length(gap[i - 1]) + F.length(value[i - 1])),
        )
        return F.transform(
            F.array(ends),
            lambda end: F.transform(
                value,
                lambda v, i: F.struct(
                    (end[i] + F.length(gap[i])).alias("start"),
                    end[i + 1].alias("end"),
                    v.alias("value"),
                    F.right(gap[i], F.lit(NEARBY)).alias("before"),
                    F.left(gap[i + 1], F.lit(NEARBY)).alias("after"),
                ),
            ),
        )[0]

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    found = F.filter(F.array(both), lambda m: F.size(m["value"]) > 0)
    return F.flatten(F.transform(found, placed))


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with one of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def scan(texts: DataFrame, text_col: str) -> DataFrame:
    """Every row of ``texts`` with its matches, written to the shared folder.

    Adds ``pii_row`` (an id of the row), ``pii_forms`` (matches of the fixed forms with
    their kind, in the order of ``FORMS`` and then by start) and ``pii_tokens``
    (possible identifiers that no such match touches).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_kind(kind: str) -> Column:
        pattern, holds = FORMS[kind]
        found = F.transform(
            F.filter(matches(text, pattern), lambda m: holds(m["value"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), *[m[c].alias(c) for c in SPAN]),
        )
        return F.when(text.contains("@"), found).otherwise(F.array().cast(SPANS)) if kind == "email" else found

    kinds = [of_kind(kind) for kind in FORMS]
    forms = texts.withColumn("pii_row", F.monotonically_increasing_id()).withColumn("pii_forms", F.concat(*kinds))
    tokens = F.filter(matches(text, TOKEN), lambda t: ~overlaps(t, F.col("pii_forms")))
    return stored(forms.withColumn("pii_tokens", tokens))


def _patterns(before: Column, after: Column) -> Column:
    """Lexical patterns of a place: the two words before it, and the word on either side of it."""

    def words(text: Column) -> Column:
        return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")

    near = F.struct(words(before).alias("left"), words(after).alias("right"))
    both = F.transform(
        F.array(near),
        lambda n: F.array(
            F.when(F.size(n["left"]) > 1, F.concat_ws(" ", F.slice(n["left"], -2, 2), F.lit("_"))),
            F.when(
                (F.size(n["left"]) > 0) & (F.size(n["right"]) > 0),
                F.concat_ws(" ", F.element_at(n["left"], -1), F.lit("_"), n["right"][0]),
            ),
        ),
    )[0]
    return F.array_compact(both)


def discover(scanned: DataFrame, rounds: int = 3, support: int = 5, trust: float = 0.8) -> DataFrame:
    """``pii_row``, ``start`` and ``end`` of the identifiers that trusted patterns surround.

    A pattern is trusted if it surrounds at least ``support`` different trusted
    identifiers and these make up at least ``trust`` of all that it surrounds.  An
    identifier without a fixed form is trusted once the patterns around it leave a
    doubt of at most ``1 - trust``.  Copies of a text count once, as identifiers do.
    """

    def places(column: str, known: bool) -> DataFrame:
        found = scanned.select("pii_row", F.explode(column).alias("m"))
        patterns = F.explode(_patterns(F.col("m.before"), F.col("m.after"))).alias("pattern")
        return found.select("pii_row", "m.start", "m.end", F.lower("m.value").alias("value"), F.lit(known).alias("known"), patterns)

    tokens = places("pii_tokens", False)
    graph = stored(
        places("pii_forms", True).union(tokens).groupBy("pattern", "value").agg(F.max("known").alias("known"))
    )
    trusted = None
    patterns = None
    for _ in range(rounds):
        edges = graph.withColumn("weight", F.col("known").cast("double"))
        if trusted is not None:
            edges = graph.join(trusted, "value", "left").withColumn(
                "weight", F.when(F.col("known"), 1.0).otherwise(F.coalesce("sure", F.lit(0.0)))
            )
        patterns = stored(
            edges.groupBy("pattern")
            .agg(F.avg("weight").alias("share"), F.count_if(F.col("weight") > 0).alias("seen"))
            .where((F.col("seen") >= support) & (F.col("share") >= trust))
            .select("pattern", "share")
        )
        trusted = (
            graph.where(~F.col("known"))
            .join(patterns, "pattern")
            .groupBy("value")
            .agg((1 - F.exp(F.sum(F.log(1.001 - F.col("share"))))).alias("sure"))
            .where(F.col("sure") >= trust)
        )
    return tokens.join(patterns, "pattern").join(trusted.select("value"), "value", "left_semi").select("pii_row", "start", "end").distinct()


def _with_spans(texts: DataFrame, text_col: str) -> DataFrame:
    """Every row of ``texts`` as the column ``row``, with its ``pii_spans``."""
    scanned = scan(texts.select(F.struct("*").alias("row")), f"row.`{text_col}`")
    found = discover(scanned).groupBy("pii_row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("pii_found"))

    def span(kind: Column, m: Column) -> Column:
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"))

    spans = F.concat(
        F.transform("pii_forms", lambda m: span(m["kind"], m)),
        F.coalesce(F.transform("pii_found", lambda m: span(F.lit("identifier"), m)), F.array().cast(PLAIN_SPANS)),
    )
    return scanned.join(found, "pii_row", "left").select("row", spans.alias("pii_spans"))


def personal_data(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``texts`` with ``pii_spans``: ``kind``, ``start`` and ``end`` by kind as in ``KINDS``, then start.

    ``start`` and ``end`` count characters (code points), end exclusive.  Spans of
    different kinds may overlap.  Null and empty texts have none.  An old column
    ``pii_spans`` is replaced; all others stay.
    """
    own = [F.col("row")[c].alias(c) for c in texts.columns if c != "pii_spans"]
    return _with_spans(texts, text_col).select(*own, "pii_spans")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in capitals and brackets; of overlapping spans the first names the whole."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(kept, label))).otherwise(state["parts"]).alias("parts"),
        )

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = F.aggregate(
        ordered, empty, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_personal_data(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with all personal data in ``text_col`` replaced by its kind; all other columns stay."""
    clean = redacted(F.col("row")[text_col], F.col("pii_spans"))
    return _with_spans(texts, text_col).select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in texts.columns])
