"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (number ranges, check digits) find base spans.
They miss what merges with its surroundings, such as two card numbers that stand
side by side. Generous patterns therefore propose more, overlapping candidates.
Boosted trees, fitted on made-up examples and on candidates of the same corpus
that the strict rules settle, score each by its format and context, and a
threshold per kind, calibrated for precision, selects those to add.

All of this is column functions and Spark's own tree learner. Positions come
from the lengths of the pieces between matches, since Spark's pattern functions
return none. Patterns use possessive and bounded repetition, so that very long
texts neither take quadratic time nor exhaust the stack.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.common import staged
from riskweave.llm.personal_examples import examples

KINDS = ("email", "ip", "card", "phone")
JOINT = "\x01"  # stands for a dot between two characters of a host name
#: Strict patterns. Each finds the same spans as the plain form beside it, leftmost first.
BASE = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<![A-Za-z0-9._%+{JOINT}-]))[A-Za-z0-9._%+{JOINT}-]++@[A-Za-z0-9-]++{JOINT}[A-Za-z0-9{JOINT}-]*+",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ where it has 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT = r"(?: ?[\[({<] ?(?:at|AT|ät|arroba|arobase|@) ?[\])}>] ?| (?:at|AT|arroba|arobase) | ?@ ?)"
_DOT = r"(?:\.| ?[\[({<] ?(?:dot|DOT|punkt|punto|point|\.) ?[\])}>] ?| (?:dot|DOT|punkt|punto|point) )"
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9])"
#: Generous patterns for further candidates of a kind. They may overlap, also with each other.
WIDE = {
    "email": (rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}",),
    "ip": (rf"(?<![0-9]){_BYTE}(?: ?[\[({{]?(?:\.|dot)[\])}}]? ?{_BYTE}){{3}}",
           r"(?<![0-9A-Za-z:])(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{2,38}(?:[0-9A-Fa-f]|::)(?![0-9A-Za-z]|:[0-9A-Fa-f:])"),
    "card": (r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .\u00a0/_-]{1,3})(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?![0-9])",),
    "phone": (r"(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
              r"(?<![0-9A-Za-z+])(?:0[0-9]{8,12}|\(?0[0-9]{1,5}\)?(?:[ ./-]{1,3}[0-9]{2,8}){1,5}"
              r"|\(?[1-9][0-9]{1,4}\)?(?:[ ./-][0-9]{2,4}){2,4}|[1-9][0-9]{2,4}[ /-][0-9]{4,8})(?![0-9A-Za-z])"),
}
#: Words before a span that tell its kind.
CUES = {"email": r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|courriel|write to|reach)\b[^\p{L}]*+(?:\p{L}{1,3}[^\p{L}]+)?$",
        "phone": r"(?i)\b(?:tel|phone|call|telefon|teléfono|téléphone|fax|mobile?|handy|cell|llame|appelez|ruf)\b[^\p{L}]*+(?:\p{L}{1,3}[^\p{L}]+)?$"}
DATE = r"^(?:(?:19|20)[0-9]{2}[ ./-][01]?[0-9][ ./-][0-3]?[0-9]|[0-3]?[0-9][ ./-][0-3]?[0-9][ ./-](?:19|20)?[0-9]{2})(?![0-9])"
#: IPv6: eight groups, or fewer with one gap.
IPV6 = r"^(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?!.*::.*::)(?!(?:[^:]*:){8})(?=.*::)[0-9A-Fa-f:]++)$"
CONTEXT = 24  # characters of context kept on each side
FEATURES = ("n_digits", "n_groups", "check_digit", "first_digit", "brackets", "digits_near", "letters_before",
            "letters_after", "same_digit", "is_phone", "is_email", "is_ip", "cue", "form", "spelled", "date")


def _matches(text: Column, pattern: str, kind: str, source: str) -> Column:
    """One struct per match: its number, the characters since the match before, the match and its context."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.transform(F.array(F.struct(found.alias("f"), between.alias("b"))), lambda x: F.transform(
        x["f"], lambda m, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(source).alias("source"), i.alias("i"),
            F.length(F.get(x["b"], i)).alias("gap"), m.alias("match"),
            F.right(F.concat(F.coalesce(F.get(x["f"], i - 1), F.lit("")), F.get(x["b"], i)), F.lit(CONTEXT)).alias("before"),
            F.left(F.concat(F.get(x["b"], i + 1), F.coalesce(F.get(x["f"], i + 1), F.lit(""))), F.lit(CONTEXT)).alias("after"))))
    return pairs[0]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.split(F.lit("0246813579"), "")
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.try_cast("int"))
                    .otherwise(F.get(doubled, c.try_cast("int")).cast("int"))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def candidate_spans(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All matches of all patterns with their positions; a text without any keeps one row with a null kind.

    The column ``text`` holds a hash: with the id, it names the text.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,source:string,i:int,gap:int,match:string,before:string,after:string>>")
    joined = F.regexp_replace(F.translate(text, JOINT, "\x02"), r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", JOINT)
    parts = [F.when(F.contains(text, F.lit("@")), _matches(joined, BASE["email"], "email", "base")).otherwise(none)]
    wide = {k: [_matches(text, p, k, f"wide{i}") for i, p in enumerate(patterns)] for k, patterns in WIDE.items()}
    parts.append(F.when(text.rlike(f"{_AT}[A-Za-z0-9-]++{_DOT}[A-Za-z0-9-]"), F.concat(*wide["email"])).otherwise(none))
    parts.append(F.when(text.rlike(r"[0-9] ?[\[({]?(?:\.|dot)[\])}]? ?[0-9]|:[0-9A-Fa-f]{0,4}:"), F.concat(*wide["ip"])).otherwise(none))
    digits = [_matches(text, BASE[k], k, "base") for k in KINDS[1:]] + wide["card"] + wide["phone"]
    parts.append(F.when(text.rlike(r"[0-9][0-9 ()./_\u00a0-]{5}"), F.concat(*digits)).otherwise(none))
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text"), F.explode_outer(F.concat(*parts)).alias("m"))
    rows = rows.select("id", "text", "m.*").repartition("id", "text").distinct()
    so_far = Window.partitionBy("id", "text", "kind", "source").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    return rows.withColumn("digits", F.regexp_replace("match", "[^0-9]", ""))


def _valid(rows: DataFrame) -> Column:
    """Whether a match of a strict pattern passes the checks of its kind."""
    small = F.regexp_replace("match", r"(?<![0-9])0+(?=[0-9])", "").rlike(
        r"^(?:(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    n = F.length("digits")
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", _luhn(F.col("digits"))).otherwise(n.between(9, 15)))


def _features(rows: DataFrame) -> DataFrame:
    def letters(column: str) -> Column:
        return F.length(F.regexp_replace(column, r"[^\p{L}]", ""))

    kind = F.col("kind")
    # How much a match looks like its kind: a usual top-level domain and a local part that is no plain word, a whole IPv6
    # address or four bytes, an area code.
    form = (F.when(kind == "email", F.col("match").rlike(r"(?i)[^a-z](?:com|org|net|edu|gov|info|io|[a-z]{2})$").cast("int")
                   + F.col("match").rlike(r"^[A-Za-z]+[0-9._+-]+[A-Za-z0-9]").cast("int"))
            .when(kind == "ip", (F.col("match").rlike(IPV6) | ~F.contains("match", F.lit(":"))).cast("int"))
            .when(kind == "phone", F.col("match").rlike(r"^\(?0").cast("int")))
    near = F.concat(F.right("before", F.lit(3)), F.left("after", F.lit(3)))
    values = {
        "n_digits": F.length("digits"), "n_groups": F.size(F.split("match", r"[^0-9]+")),
        "check_digit": _luhn(F.col("digits")), "first_digit": F.left("digits", F.lit(1)),
        "brackets": F.contains("match", F.lit("(")), "digits_near": F.length(F.regexp_replace(near, "[^0-9]", "")),
        "letters_before": letters("before"), "letters_after": letters("after"),
        "same_digit": F.col("digits").rlike(r"^(.)\1+$"), "is_phone": kind == "phone", "is_email": kind == "email", "is_ip": kind == "ip",
        "cue": F.when(kind == "email", F.col("before").rlike(CUES["email"])).when(kind == "phone", F.col("before").rlike(CUES["phone"])),
        "form": form, "spelled": F.col("match").rlike(r"[\[{<]|\((?:at|AT|dot|DOT|@|\.)|[a-z0-9] (?:dot|DOT|punkt|punto|point) |@|::"),
        "date": F.col("match").rlike(DATE)}
    return rows.withColumns({f"f_{k}": F.coalesce(v.try_cast("double"), F.lit(0.0)) for k, v in values.items()})


def _examples(spark: SparkSession) -> DataFrame:
    """Features and labels of the candidates in the made-up texts; parts of personal data have no label."""
    schema = "array<struct<id:long,text:string,about:string,places:array<string>>>"
    texts = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(examples())), schema)))
    found = candidate_spans(texts, "id", "text").where("source <> 'base'").drop("text")
    place = F.concat_ws(":", "start", "end")
    label = F.when(F.array_contains("places", place), 1.0).when(F.size("places") == 0, 0.0)
    return (_features(found.join(texts.drop("text"), "id").where(F.col("kind") == F.col("about")))
            .withColumn("label", label).where("label IS NOT NULL"))


def _selected(candidates: DataFrame, precision: float) -> DataFrame:
    """Candidates that the trees accept.

    All settled ones (``label`` not null) and the made-up examples teach them;
    equal ones are counted first, so a large corpus adds few rows to learn from.
    The threshold of each kind also follows from all of them: each half is
    scored by trees that learnt from the other. Open candidates get the mean of
    both scores. Both labels of a kind weigh the same, and so do corpus and
    examples, however many of each there are.
    """
    values = [f"f_{k}" for k in FEATURES]
    assembler = VectorAssembler(inputCols=values, outputCol="_features")
    settled = candidates.where("label IS NOT NULL").withColumn("half", F.pmod(F.xxhash64("id", "text", "start", "end", "kind"), F.lit(2)))
    made = _examples(candidates.sparkSession).withColumn("half", F.pmod(F.xxhash64("id", "start", "end", "kind"), F.lit(2)))
    columns = ["kind", "label", "half", "made", *values]
    both = settled.withColumn("made", F.lit(False)).select(*columns).unionByName(made.withColumn("made", F.lit(True)).select(*columns))
    taught = staged(both.groupBy(*columns).agg(F.count("*").alias("n")), "taught")
    sizes = taught.groupBy("kind", "label", "made").agg(F.sum("n").alias("_all"))
    taught = assembler.transform(taught.join(F.broadcast(sizes), ["kind", "label", "made"])
                                 .withColumn("weight", F.lit(1000.0) * F.col("n") / F.col("_all")))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=15, maxDepth=5, seed=7)
    halves = [taught.where(F.col("half") == h) for h in (0, 1)]
    models = [trees.fit(half) for half in halves]

    def scored(rows: DataFrame, model: GBTClassificationModel, name: str = "score") -> DataFrame:
        return model.transform(rows).withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    judged = scored(halves[0], models[1]).unionByName(scored(halves[1], models[0]))
    bins = (judged.groupBy("kind", F.round("score", 2).alias("score"))
            .agg(F.sum(F.col("label") * F.col("weight")).alias("ones"), F.sum("weight").alias("n")).orderBy(F.desc("score")).collect())
    least = F.lit(2.0)
    for kind in KINDS:
        threshold, ones, n = 2.0, 0.0, 0.0
        for row in bins:
            if row["kind"] == kind:
                ones, n = ones + row["ones"], n + row["n"]
                if ones >= precision * n:
                    threshold = row["score"]
        least = F.when(F.col("kind") == kind, max(0.5, threshold)).otherwise(least)
    still_open = scored(scored(assembler.transform(candidates.where("label IS NULL")), models[0], "_one"), models[1], "_other")
    taken = still_open.where(F.round((F.col("_one") + F.col("_other")) / 2, 2) >= least)
    # Of spans that lie inside each other, the outer one stays.
    before = Window.partitionBy("id", "text").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    return (taken.withColumn("reach", F.max("end").over(before)).where("reach IS NULL OR end > reach")
            .select("id", "text", "kind", "start", "end"))


def _met(wide: DataFrame, base: DataFrame) -> DataFrame:
    """The candidates ``wide``, and whether each meets a base span (``hit``), and one of its own kind (``same``).

    Where candidates stand by their end and base spans by their start, a candidate
    meets one exactly if those before it reach beyond its start. One sorted pass
    per text tells, however many spans it holds.
    """
    both = wide.withColumn("at", F.col("end")).unionByName(
        base.withColumns({"at": F.col("start"), "reach": F.col("end")}), allowMissingColumns=True)
    before = Window.partitionBy("id", "text").orderBy("at", F.col("reach").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    own = reduce(lambda c, k: c.when(F.col("kind") == k, F.max(F.when(F.col("kind") == k, F.col("reach"))).over(before)),
                 KINDS[1:], F.when(F.col("kind") == KINDS[0], F.max(F.when(F.col("kind") == KINDS[0], F.col("reach"))).over(before)))
    seen = both.select("*", F.max("reach").over(before).alias("_any"), own.alias("_own")).where("reach IS NULL")
    return seen.select("*", F.coalesce(F.col("_own") > F.col("start"), F.lit(False)).alias("same"),
                       F.coalesce(F.col("_any") > F.col("start"), F.lit(False)).alias("hit")).drop("at", "reach", "_any", "_own")


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.95) -> DataFrame:
    """Base and added spans of every text.

    Returns per text: the id and ``spans``, an array of (kind, start, end, base)
    in the order of kind and start; positions count characters, the end is
    exclusive. Base spans are never dropped; added ones do not overlap base
    spans. Null and empty texts have none. Rows with the same id and text give
    one row; ``text_hash`` tells texts apart that share an id, or have none.
    Other columns are ignored. The trees learn from all settled candidates and
    from made-up examples, so that small tables are treated like large ones.
    """
    rows = staged(candidate_spans(df, id_col, text_col).drop("gap", "i"), "candidates")
    order = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    base = rows.where((F.col("source") == "base") & _valid(rows)).select("id", "text", "kind", "start", "end")
    met = _met(rows.where("source <> 'base'").select("id", "text", "kind", "start", "end", "digits", "match", "before", "after").distinct(), base)
    # Settled: the strict rules took the candidate, or saw exactly it and refused it. Runs of numbers stay open.
    alone = ~F.col("before").rlike(r"[0-9][ -]?$") & ~F.col("after").rlike("^[ -]?[0-9]")
    label = (F.when(F.col("same"), 1.0).when(F.col("hit"), 0.0)
             .when(alone & (F.col("kind") == "card") & ~_luhn(F.col("digits")), 0.0))
    added = _selected(staged(_features(met).withColumn("label", label), "judged"), precision)
    spans = base.withColumn("base", F.lit(True)).unionByName(added.withColumn("base", F.lit(False)))
    every = rows.select("id", "text").distinct().unionByName(spans, allowMissingColumns=True)
    span = F.struct(order.alias("k"), "start", "end", "kind", "base")
    listed = every.groupBy("id", "text").agg(F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("s"))
    found = F.transform("s", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"),
                                                x["end"].alias("end"), x["base"].alias("base")))
    return listed.select(F.col("id").alias(id_col), F.col("text").alias("text_hash"), found.alias("spans"))


def redact(df: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace each span in the texts by its kind in square brackets; overlapping spans become one.

    ``found`` is the result of :func:`find_personal_data`. All rows and columns of
    ``df`` are kept, and texts without spans stay as they are, null ones too.
    """
    rows = found.select(F.col(f"`{id_col}`").alias("_id"), F.col("text_hash").alias("_hash"), F.inline("spans"))
    before = Window.partitionBy("_id", "_hash").orderBy("start", "end", "kind")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_new", F.when(F.col("start") < reach, 0).otherwise(1)).withColumn("_n", F.sum("_new").over(before))
    cuts = (rows.groupBy("_id", "_hash", "_n").agg(F.min("start").alias("s"), F.max("end").alias("e"), F.min_by("kind", "start").alias("k"))
            .groupBy("_id", "_hash").agg(F.sort_array(F.collect_list(F.struct("s", "e", "k"))).alias("_cuts")))
    text, cut = F.col(f"d.`{text_col}`"), F.col("c._cuts")
    pieces = F.transform(cut, lambda x, i: F.concat(
        F.substring(text, F.coalesce(F.get(cut, i - 1)["e"], F.lit(0)).cast("int") + 1,
                    (x["s"] - F.coalesce(F.get(cut, i - 1)["e"], F.lit(0))).cast("int")),
        F.lit("["), F.upper(x["k"]), F.lit("]")))
    rest = F.substring(text, F.element_at(cut, -1)["e"].cast("int") + 1, F.length(text))
    new = F.when(cut.isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    same = (F.col(f"d.`{id_col}`").eqNullSafe(F.col("c._id"))
            & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("c._hash")))
    return df.alias("d").join(cuts.alias("c"), same, "left").select(
        *[new.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in df.columns])
