"""Personal data in texts: formats that can be checked, and identifiers met in the same contexts.

Emails, IP addresses, card and phone numbers are found by their formats. These
seeds show in which contexts the corpus writes identifiers: after and before
which two words, and behind which letters. Contexts and the identifiers in them form a
graph. Over some rounds contexts are rated by their identifiers and identifiers
by their contexts, starting from the seeds; well-rated contexts then reveal
identifiers in other formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables
from nearbite.operators.joins import keyed_join
from nearbite.session import scratch_path

# Formats by kind, in the order of reports. Possessive repeats keep long runs linear.
EMAIL_LOCAL = r"[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{EMAIL_LOCAL})){EMAIL_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What identifiers in unknown formats look like: two to four groups of digits with blanks
# between them, a word with a digit, or words held together by a dot, underscore or at sign.
_DIGITS = r"[(]?[0-9][0-9().-]*+"
_CODE = rf"(?<!\S)(?:{_DIGITS}(?:\x20{_DIGITS}){{1,3}}(?![^\s,;:!?])|[^\s0-9]*+[0-9]\S*+|\p{{L}}++[._@]\p{{L}}\S*+)"
_LEAST_CODE = 6
# Characters to each side of a match in which its neighbouring words are looked for.
_SIDE = 80
# Texts without this can't hold the kind.
_NEEDS = {"email": "@", "phone": "+"}


def found(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start`` and ``end`` in code points, ``value``, and some text to its ``left`` and ``right``."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def with_sides(all_pieces: Column) -> Column:
        def sides(p: Column, k: Column) -> Column:
            # Neighbouring matches are words of the text too.
            at = {step: F.get(all_pieces, k + step) for step in (-2, -1, 1, 2)}
            left = [at[-2]["value"], at[-1]["before"], at[-1]["value"], p["before"]]
            right = [at[1]["before"], at[1]["value"], at[2]["before"], at[2]["value"]]
            return F.struct(
                F.length(p["before"]).alias("gap"),
                p["value"].alias("value"),
                F.right(F.concat_ws("", *(F.right(x, F.lit(_SIDE)) for x in left)), F.lit(_SIDE)).alias("left"),
                F.left(F.concat_ws("", *(F.left(x, F.lit(_SIDE)) for x in right)), F.lit(_SIDE)).alias("right"),
            )

        return F.filter(F.transform(all_pieces, sides), lambda p: p["value"].isNotNull())

    # The array of one binds the pieces to a name, so that they are computed once.
    matches = F.get(F.transform(F.array(pieces), with_sides), F.lit(0))
    ends = F.aggregate(
        matches,
        F.array(F.lit(0)),
        lambda ends, m: F.array_append(ends, F.element_at(ends, -1) + m["gap"] + F.length(m["value"])),
    )
    return F.transform(
        F.arrays_zip(matches.alias("m"), F.slice(ends, 2, F.size(matches)).alias("end")),
        lambda x: F.struct(
            (x["end"] - F.length(x["m"]["value"])).alias("start"),
            x["end"].alias("end"),
            x["m"]["value"].alias("value"),
            x["m"]["left"].alias("left"),
            x["m"]["right"].alias("right"),
        ),
    )


def _luhn(digits: Column) -> Column:
    """Whether the check sum of a digit string holds: every second digit from the right counts double."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.when(d >= "5", 1).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _around(m: Column) -> list[Column]:
    """The contexts ``after`` and ``next``: two words to the left and two to the right of a match."""
    left = F.rtrim(F.regexp_replace(m["left"], r"\s++", " "))
    right = F.ltrim(F.regexp_replace(F.regexp_replace(m["right"], r"^\S++", ""), r"\s++", " "))
    return [
        F.concat(F.lit("after "), F.substring_index(left, " ", -2)).alias("after"),
        F.concat(F.lit("next "), F.substring_index(right, " ", 2)).alias("next"),
    ]


def _spans(text: Column, kind: str) -> Column:
    valid = F.filter(found(text, FORMATS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), *_around(m)))
    may = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]")
    return F.when(may, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string,after:string,next:string>>"))


def _behind(value: Column) -> Column:
    """The context ``behind``: what stands before the first digit, if it has a letter."""
    prefix = F.regexp_extract(value, "^([^0-9]*+)[0-9]", 1)
    return F.concat(F.lit("behind "), F.when(prefix.rlike(r"\p{L}"), prefix).otherwise(""))


def _codes(text: Column) -> Column:
    """What may be identifiers, of ``_LEAST_CODE`` characters or more without closing marks, and their contexts."""
    trimmed = F.transform(
        found(text, _CODE),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.regexp_replace(m["value"], "[^A-Za-z0-9]++$", "").alias("value"),
            *_around(m),
            _behind(m["value"]).alias("behind"),
        ),
    )
    return F.filter(trimmed, lambda c: F.length(c["value"]) >= _LEAST_CODE)


def discover(codes: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 3) -> DataFrame:
    """``value, kind`` of identifiers in no known format, from rows ``value, context, kind`` (null if unknown).

    A context needs ``support`` different seeds of a kind. Its rating is the mean of
    its identifiers' ratings, one unknown counted in addition; an identifier's is that
    of its best context. After the last round, ratings of ``least`` or more count.
    """
    spark = codes.sparkSession
    links = codes.groupBy("value", "context").agg(F.max("kind").alias("kind"))
    seeds = links.where("kind is not null").groupBy("context", "kind").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    kinds = seeds.groupBy("context").agg(F.max(F.struct("n", "kind"))["kind"].alias("found"))
    graph_path = scratch_path(spark, "contexts")
    keyed_join(links, kinds, "context").write.parquet(graph_path)
    graph = spark.read.parquet(graph_path)
    rated = graph.withColumn("rating", F.col("kind").isNotNull().cast("double"))
    for _ in range(rounds):
        contexts = rated.groupBy("context").agg((F.sum("rating") / (F.count("*") + 1)).alias("context_rating"))
        best = keyed_join(graph, contexts, "context").groupBy("value").agg(F.max(F.struct("context_rating", "found")).alias("best"))
        rating = F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("best.context_rating"))
        path = scratch_path(spark, "ratings")
        graph.join(best, "value").withColumn("rating", rating).write.parquet(path)
        rated = spark.read.parquet(path)
    new = rated.where(F.col("kind").isNull() & (F.col("rating") >= least))
    return new.groupBy("value").agg(F.max("best.found").alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs``: arrays of ``kind, start, end``, in order of kind and place.

    ``base`` has what the formats find, ``spans`` also what contexts reveal. Positions
    count code points, the end is exclusive. Null texts are read as empty and have
    no spans; repeated rows each keep theirs; other columns are ignored.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*(_spans(text, kind) for kind in FORMATS))
    codes = F.when(text.rlike(r"[0-9]|\p{L}[._@]\p{L}"), _codes(text))
    docs.select("doc_id", F.xxhash64(text).alias("digest"), base.alias("seeds"), codes.alias("codes")).write.parquet(path)
    base = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    read = spark.read.parquet(path).withColumn("base", base)

    overlapping = F.filter("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("c.start")))
    mentions = read.select("doc_id", "digest", "base", F.explode("codes").alias("c")).distinct()
    mentions = mentions.withColumn("end", F.col("c.start") + F.length("c.value")).withColumn("kind", F.get(overlapping, F.lit(0))["kind"])
    # Known identifiers teach as a whole, with blanks or without digits too.
    seeds = read.select(F.explode("seeds").alias("s")).select("s.value", F.explode(F.array("s.after", "s.next")).alias("context"), "s.kind")
    contexts = F.explode(F.array("c.after", "c.next", "c.behind")).alias("context")
    new = discover(mentions.select("c.value", contexts, "kind").unionByName(seeds).where("context not in ('after ', 'behind ', 'next ')"))
    placed = mentions.where("kind is null").withColumn("value", F.col("c.value")).drop("kind").join(new, "value")
    more = placed.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("d")).agg(
        F.collect_set(F.struct("kind", F.col("c.start").alias("start"), "end")).alias("more")
    )
    joined = read.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")), "left")
    everything = F.concat("base", F.coalesce("more", F.array()))
    order = F.array(*map(F.lit, FORMATS))
    ranked = F.array_sort(F.transform(everything, lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(spans).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts by format, a digest of these spans, and all spans."""
    spans = personal_data(tables.read(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return spans.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
