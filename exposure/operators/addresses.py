"""Street addresses written alike, and those that are probably the same building written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.sources.tables import Sources

SITE = ("street", "city", "postal_code", "country_code")
MIN_SIMILARITY = 0.6
# Up to so many addresses with the same digits in one place are all compared with one another.
ALL_COMPARED = 100
# A run is common if more than this share of the streets has it.
COMMON = 1 / 200


def _plain(c: str) -> Column:
    """Text in lower case, without outer spaces and with single inner ones."""
    return F.regexp_replace(F.trim(F.lower(F.col(c))), " +", " ")


def _sites(src: Sources) -> DataFrame:
    return (
        src.addresses.filter(F.trim("street") != "")
        .select(F.col("parent_id").alias("location_id"), *[_plain(c).alias(c) for c in SITE])
        .withColumn("postal_code", F.regexp_replace("postal_code", "^([0-9]{5})-[0-9]{4}$", "$1"))
    )


def located_sites(src: Sources) -> DataFrame:
    """``location_id`` and site of every address with a street; a site is its street, city, postal code and country.

    Case, repeated spaces and the last four digits of a nine-digit postal code don't tell sites apart.
    """
    return _sites(src).distinct()


def _runs(street: Column) -> Column:
    """The distinct runs of three neighbouring characters; a shorter street is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(street) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(street, at, F.lit(3))))


def _digits(street: Column) -> Column:
    return F.regexp_replace(street, "[^0-9]", "")


def _marks(runs: Column) -> Column:
    """A number with one of 64 bits set for each run.  A bit that another street lacks stands for a run that it lacks."""

    def marked(marks: Column, run: Column) -> Column:
        bit = F.pmod(F.xxhash64(run), F.lit(64)).cast("int")
        return marks.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    return F.aggregate(runs, F.lit(0).cast("long"), marked)


def common_runs(streets: DataFrame) -> list[str]:
    """Runs that more than ``COMMON`` of the streets have.  As streets are short, there are a few thousand at most."""
    counts = streets.select(F.explode(_runs(F.col("street"))).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("streets"))
    least = streets.agg(F.count(F.lit(1)) * COMMON).scalar()
    return [row.run for row in counts.where(F.col("streets") > least).select("run").collect()]


def _rare_runs(runs: Column, common: list[str], min_similarity: float) -> Column:
    """The first of a street's runs, in an order that has runs with digits last and common ones before them.

    Two streets as similar as asked share at least one of these, as each street leaves out
    fewer runs than it would have to share.  This holds for any order that is the same for all streets.
    """
    ordered = F.array_sort(F.transform(runs, lambda r: F.struct(r.rlike("[0-9]").alias("digit"), r.isin(common).alias("common"), r.alias("run"))))
    # The small allowance keeps rounding from leaving out one run too many.
    kept = F.size(runs) - F.ceil(F.size(runs) * min_similarity - 1e-9) + 1
    return F.transform(F.slice(ordered, F.lit(1), kept.cast("int")), lambda r: r["run"])


def meeting_sites(sites: DataFrame, min_similarity: float) -> DataFrame:
    """Every different site once for each ``meeting`` at which it can find similar ones: a number that stands for what they share.

    Sites with the same digits in one city or postal code meet.  Where they are many, only
    those meet that share a rare run too.  Addresses that are alone there are left out.
    Different meetings may rarely get the same number, so what meets has still to be compared.
    ``size`` counts the runs of the street, and ``marks`` tells most streets apart without comparing runs.
    """
    places = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("place")) for c in ("city", "postal_code")])
    spot = F.xxhash64("country_code", _digits(F.col("street")), "kind", "place").alias("spot")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.inline(places)).where("place IS NOT NULL").select(*SITE, spot)

    spots = placed(sites).groupBy("spot").agg(F.count(F.lit(1)).alias("addresses")).where("addresses > 1")
    rare = _rare_runs(F.col("runs"), common_runs(sites), min_similarity)
    known = {"size": F.size("runs"), "marks": _marks(F.col("runs"))}
    shared = F.when(F.col("addresses") > ALL_COMPARED, rare).otherwise(F.array(F.lit("")))
    return (
        placed(sites.distinct())
        .join(spots, "spot")
        .withColumn("runs", _runs(F.col("street")))
        # Defaults spare Spark a check of every address for nulls, which a street with runs never gives.
        .select(*SITE, "spot", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in known.items()], F.explode(shared).alias("run"))
        .select(*SITE, "size", "marks", F.xxhash64("spot", "run").alias("meeting"))
    )


def similar_addresses(src: Sources, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of different sites whose streets are alike, in one country and one city or postal code.

    Both streets must hold the same digits in the same order.  ``similarity`` is the share of
    runs of three characters that both streets have.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(f"min_similarity must be above 0 and at most 1, not {min_similarity}")
    meeting = meeting_sites(_sites(src).select(*SITE), min_similarity)
    # Both sides grow with the book, so neither is sent whole to every executor.
    a, b = meeting.alias("a"), meeting.hint("merge").alias("b")
    runs = F.col("a.size") + F.col("b.size")
    shared = F.size(F.array_intersect(_runs(F.col("a.street")), _runs(F.col("b.street"))))
    similarity = shared / (runs - shared)
    shared_at_most = F.col("a.size") - F.bit_count(F.col("a.marks").bitwiseAND(F.bitwise_not("b.marks")))

    def site(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in ("street", "city", "postal_code")])

    together = (
        (F.col("a.meeting") == F.col("b.meeting"))
        & (shared_at_most * (1 + min_similarity) >= runs * min_similarity - 1e-6)
        & (site("a") < site("b"))
        & F.col("a.country_code").eqNullSafe(F.col("b.country_code"))
        & ((F.col("a.city") == F.col("b.city")) | (F.col("a.postal_code") == F.col("b.postal_code")))
        & (_digits(F.col("a.street")) == _digits(F.col("b.street")))
        & (similarity >= min_similarity)
    )
    named = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("a", "b") for c in ("street", "city", "postal_code")]
    # A pair may have met more than once.
    return a.join(b, together).select("a.country_code", *named, similarity.alias("similarity")).distinct()
