"""Personal data in texts: exact patterns, and spans that boosted trees add."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
#: What always counts, if ``_valid`` agrees.  Repeats are possessive where nothing
#: that follows could need a character back, so long runs need no deep recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may be personal data: written-out addresses, and numbers with other separators.
CANDIDATES = {
    "written": r"[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)++",
    "number": r"(?<![A-Za-z0-9])[+(]{0,2}[0-9](?:[ ()./:-]{0,2}+[0-9]){7,18}+(?![A-Za-z0-9])",
}
FEATURES = ("n_digits", "luhn", "n_groups", "small_groups", "call", "at", "dots", "longest", "cue")
#: Words right before a phone number, in lower case.
PHONE_CUE = (r"(?<!\p{L})(?:tel|tele(?:ph|f)one?|t[eé]l[eé](?:phone|fono)|phone|fon|call|ring|fax|mobile?|m[oó]vil|cell|handy)"
             r"(?: (?:me|us|at|on|is|no|nr|number))*[^\p{L}]*$")
#: Spans are added from the least probability at which so many of 1 are right.
PRECISION = 0.99


def _luhn(value: Column) -> Column:
    """Whether the digits of a short text pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        2 * d.try_cast("int") - F.when(d.try_cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _valid(kind: Column, value: Column) -> Column:
    n = _n_digits(value)
    parts = F.transform(F.split(value, "[.]"), lambda p: F.length(F.ltrim(p, F.lit("0"))) * 1000 + F.coalesce(
        F.when(F.length(F.ltrim(p, F.lit("0"))) <= 3, F.concat(F.lit("0"), p).try_cast("decimal(38,0)")), F.lit(0)))
    return F.when(kind == "ip", F.forall(parts, lambda p: p <= 3255)).when(
        kind == "card", F.when(n.between(16, 19), _luhn(value)).otherwise(False)).when(
        kind == "phone", n.between(8, 15)).otherwise(True)


def _found(name: str, pattern: str, text: Column, worth: Column) -> Column:
    """Matches of a pattern with the characters since the match before, in order."""
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(worth, F.transform(values, lambda v, i: F.struct(
        F.lit(name).alias("source"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), v.alias("value"),
        F.lower(F.right(F.get(gaps, i), F.lit(24))).alias("before")))).otherwise(
        F.expr("cast(array() as array<struct<source:string,i:int,gap:int,value:string,before:string>>)"))


def _plain(value: Column) -> Column:
    """A candidate in the spelling of the exact patterns: signs for written-out words, no spaces."""
    signs = F.regexp_replace(F.regexp_replace(value, r"[(\[]at[)\]]", "@"), r"[(\[]dot[)\]]", ".")
    return F.regexp_replace(signs, " ", "")


def _is_call(value: Column, before: Column) -> Column:
    """Whether a number is written as one to call: with a plus, or after a word such as "phone"."""
    return F.ltrim(value, F.lit("(")).startswith("+") | before.rlike(PHONE_CUE)


def _meaning(source: Column, value: Column, before: Column) -> Column:
    """The kind of data that a candidate is in its plain spelling; null for none."""
    plain, digits = _plain(value), F.regexp_replace(value, "[^0-9]", "")
    return F.when(source == "written", F.when(plain.rlike(rf"\A(?:{PATTERNS['email']})\z"), "email")).when(
        plain.rlike(rf"\A(?:{PATTERNS['ip']})\z") & _valid(F.lit("ip"), plain), "ip").when(
        _valid(F.lit("card"), digits), "card").when(_is_call(value, before) & _valid(F.lit("phone"), digits), "phone")


def _features(spans: DataFrame) -> DataFrame:
    value = F.col("value")
    groups = F.split(F.regexp_replace(value, r"^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    cue = F.col("before").rlike(r"(?:mail|tel|phone|fon|call|fax|mobil|card|karte|carte|tarjeta|ip|write|contact)[^\p{L}]*$")
    return spans.withColumns({
        "n_digits": _n_digits(value).cast("double"), "luhn": _luhn(value).cast("double"), "n_groups": F.size(groups).cast("double"),
        "small_groups": F.forall(groups, lambda g: F.coalesce(F.length(g) <= 3, F.lit(False))).cast("double"),
        "call": _is_call(value, F.col("before")).cast("double"), "at": value.rlike("(?i)@|[(\\[]at[)\\]]").cast("double"),
        "dots": F.size(F.regexp_extract_all(value, F.lit(r"(?i)\.|[(\[]dot[)\]]"), F.lit(0))).cast("double"),
        "longest": F.array_max(F.transform(groups, lambda g: F.length(g))).cast("double"), "cue": cue.cast("double")})


def _probability() -> Column:
    """What the trees give a candidate, rounded alike for the threshold and for what it's compared with."""
    return F.round(vector_to_array("probability")[1], 3)


def _learned(spans: DataFrame) -> tuple | None:
    """Boosted trees over candidates and the threshold of ``PRECISION``; None if there
    is nothing to tell apart.  A candidate is labelled by the exact rules in its plain
    spelling, so ``name (at) host (dot) org`` counts like ``name@host.org``, and a number
    after a word such as "phone" like one with a plus.  Trees see its form and the words
    before it in the same terms, so common spellings also teach the rare ones.  All
    candidates count: those alike in all features are one row, weighted by their number."""
    right = _meaning(F.col("source"), F.col("value"), F.col("before")).isNotNull()
    pool = _features(spans.where(F.col("source").isin(*CANDIDATES))).fillna(0.0, list(FEATURES)).groupBy(
        *FEATURES, right.cast("double").alias("label"), (F.pmod(F.xxhash64("value"), F.lit(4)) > 0).alias("learned")).agg(
        F.count("*").cast("double").alias("n"))
    rows = saved(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(pool).select(
        "features", "label", "learned", "n"), "candidates")
    if rows.where("learned").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, cacheNodeIds=False, weightCol="n").fit(rows.where("learned"))
    tried = model.transform(rows.where("not learned")).select(_probability().alias("p"), "label", "n")
    order = Window.orderBy(F.desc("p"))  # probabilities have three decimals, so there are few
    share = tried.groupBy("p").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).select(
        "p", (F.sum("good").over(order) / F.sum("n").over(order)).alias("precision"))
    threshold = share.where(F.col("precision") >= PRECISION).agg(F.min("p")).first()[0]
    return None if threshold is None else (model, max(threshold, 0.5))


def personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Find personal data in whole texts.

    Adds ``spans`` to the columns of ``docs``, an array of (kind, start, end, base) in
    code points with exclusive ends, by kind as in ``KINDS`` and then by start.  Spans
    with ``base`` come from the exact patterns: leftmost matches that don't overlap
    within their kind, without those that fail a check (numbers of an address up to 255,
    card numbers of 16 to 19 digits with a right Luhn digit, phones of 8 to 15 digits).
    The others are candidates that boosted trees accept and that overlap no other span.

    Texts without ``@``, digits or written-out signs skip the patterns.  Matches and
    the columns of ``docs`` are shuffled once; without ``keep_text``, ``text`` is dropped
    before.  Null and empty texts have
    no spans.  A column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digits, at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    found = [_found(k, p, text, {"email": at, "phone": F.contains(text, F.lit("+")) & digits}.get(k, digits)) for k, p in PATTERNS.items()]
    found += [_found("written", CANDIDATES["written"], text, at | text.rlike(r"[(\[]at[)\]]")),
              _found("number", CANDIDATES["number"], text, digits)]
    head = F.expr("array(named_struct('source', cast(null as string), 'i', 0, 'gap', 0, 'value', '', 'before', ''))")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[c for c in docs.columns if keep_text or c != "text"]).alias("it"),
                       F.concat(head, *found).alias("found")).select("row", "it", F.inline("found")).withColumn("it", F.when(F.col("source").isNull(), F.col("it")))
    rows = saved(rows, "matches")

    place = Window.partitionBy("row", "source").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(place.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    base = F.col("source").isin(*KINDS) & _valid(F.col("source"), F.col("value"))
    learned = _learned(rows)
    if learned:
        model, threshold = learned
        scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_features(placed).fillna(
            0.0, list(FEATURES))))
        placed = scored.withColumn("extra", F.col("source").isin(*CANDIDATES) & (_probability() >= threshold))
    else:
        placed = placed.withColumn("extra", F.lit(False))
    placed = placed.withColumn("base", F.coalesce(base, F.lit(False))).where("source is null or base or extra")
    along = Window.partitionBy("row").orderBy("start", F.desc("base"), "end")
    earlier = F.max(F.when(F.col("source").isNotNull(), F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("base"), F.col("start"))).over(along.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    kind = F.when(F.col("base"), F.col("source")).otherwise(F.coalesce(
        _meaning(F.col("source"), F.col("value"), F.col("before")), F.when(F.col("source") == "written", "email").when(
            _n_digits(F.col("value")) >= 16, "card").otherwise("phone")))
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), kind).alias("order"), F.col("start").cast("long").alias("start"),
                    F.col("end").cast("long").alias("end"), kind.alias("kind"), F.col("base"))
    grouped = placed.withColumn("clear", clear).groupBy("row").agg(F.first("it", ignorenulls=True).alias("it"), F.sort_array(
        F.collect_list(F.when(F.col("source").isNotNull() & (F.col("base") | F.col("clear")), span))).alias("spans"))
    return grouped.select("it.*", F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))


def redacted(found: DataFrame) -> DataFrame:
    """Replace each span of ``personal_data`` in ``text`` by its kind in brackets, such
    as ``[email]``; of overlapping spans, the one that starts first names the place."""
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    text = F.col("text")
    put = F.aggregate(by_place, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
            done["out"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
            F.lit("["), s["kind"], F.lit("]"))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn("text", F.when(F.size("spans") == 0, text).otherwise(put))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return span_digests(personal_data(docs.select("doc_id", "text"), keep_text=False))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of exact spans by kind, a digest of them, and all spans as text."""
    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
