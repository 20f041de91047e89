"""Fingerprints of documents from the words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish, after which a chain starts.
ANCHORS = ("a an and are as at be but by for from had has have he her his i in is it not of on or that the this to was we were "
           "with you auf aus dem den der des die das ein eine er es für im ist mit nicht sich sie und von war zu zur au aux avec "
           "ce dans de du elle en est et il la le les ne par pas pour que qui se sur un une al como con del el los las lo más no "
           "o para por se su y").split()
_MARK = "\u0001"
_LOWEST = -(1 << 63)


def _anchor_pattern() -> str:
    """The anchors as whole words, by first letter so that few are tried at each word."""
    letters = {w[0]: sorted({v[1:] for v in ANCHORS if v[0] == w[0]}) for w in ANCHORS}
    return "(?<= )(?:" + "|".join(f"{a}(?:{'|'.join(rest)})" for a, rest in sorted(letters.items())) + ")(?= )"


def spot_signatures(text: Column) -> Column:
    """Sorted distinct hashes of the text's spots.

    A spot is a chain of two content words that starts right after an anchor; anchors
    within the chain stay as marks.  The start of the text counts as an anchor, so any
    text with a word has a spot.  A text of other characters only is its own spot, and
    an empty or null text has none."""
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(f"{_MARK} "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    words = F.regexp_replace(F.regexp_replace(words, " {2,}", " "), _anchor_pattern(), _MARK)
    word = f"[^ {_MARK}]++"
    spots = F.regexp_extract_all(words, F.lit(f"{_MARK} (?=({word}(?: (?:{_MARK} )*+{word})?+))"), F.lit(1))
    spots = F.when((F.size(spots) == 0) & (text != ""), F.array(text)).otherwise(spots)
    return F.sort_array(F.array_distinct(F.transform(spots, lambda s: F.xxhash64(s))))


def fingerprint(signatures: Column) -> Column:
    """A digest of a signature set; equal sets have equal digests."""
    return F.md5(F.array_join(signatures.cast("array<string>"), ",").cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints with a likeness of ``least`` or more.

    Returns (a, b, likeness) with a < b, where a and b are fingerprints; copies share
    one.  Sets are dealt out by length, so that a set meets only those of lengths that
    can reach the likeness, and by their first signatures in order of rarity: two similar
    sets must share one of these.  Null and empty texts have no pairs."""
    sets = docs.select(spot_signatures(F.col("text").cast("string")).alias("spots")).where("size(spots) > 0").select(
        fingerprint(F.col("spots")).alias("id"), "spots").dropDuplicates(["id"])
    width = -F.log(F.lit(least))  # lengths in one class differ by no more than the least likeness allows
    items = sets.select("id", F.explode("spots").alias("spot"))
    ranked = items.join(items.groupBy("spot").agg(F.count("*").alias("often")), "spot").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("often", "spot"))).alias("ranked"))
    size = F.size("ranked")
    heads = ranked.select("id", F.floor(F.log(size) / width).alias("length_class"), F.explode(
        F.slice("ranked", F.lit(1), size - F.ceil(size * F.lit(least - 1e-9)).cast("int") + 1)).alias("head")).select(
        "id", "length_class", "head.spot")
    left = heads.select(F.col("id").alias("a"), "spot", F.explode(F.array(*[F.col("length_class") + k for k in (-1, 0, 1)])
                                                                 ).alias("length_class"))
    pairs = left.join(heads.withColumnRenamed("id", "b"), ["spot", "length_class"]).where("a < b").select("a", "b").distinct()
    found = pairs.join(sets.select(F.col("id").alias("a"), F.col("spots").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("spots").alias("y")), "b")
    return found.where(F.least(F.size("x"), F.size("y")) >= F.greatest(F.size("x"), F.size("y")) * F.lit(least - 1e-9)).select(
        "a", "b", likeness(F.col("x"), F.col("y")).alias("likeness")).where(F.col("likeness") >= least)


def with_next(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add ``next``: text and the given columns of the document that follows by
    descending doc_id; the first follows the last.

    Ids are dealt into ranges of about equal size.  The first document of each range is
    also sent to the range before, so no task sees all documents.  Null ids come last;
    rows of one id are in order of their texts' hashes."""
    spark = docs.sparkSession
    parts = 2 * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)))
    cuts = docs.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 10 * parts)).first()[0] or []
    cuts = sorted(set(cuts))
    place = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c < F.col("id"))) if cuts else F.lit(0)
    docs = docs.withColumn("part", place)
    firsts = sorted(tuple(r) for r in docs.groupBy("part").agg(F.max("id")).collect())
    before = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    guests = F.create_map(*[F.lit(x).cast(t) for pair in before.items() for x, t in zip(pair, ("long", "int"))]) if before else None
    homes = F.array(F.struct(F.col("part").alias("home"), F.lit(False).alias("guest")))
    if before:
        guest = F.try_element_at(guests, F.col("id"))
        homes = F.when(guest.isNull(), homes).otherwise(F.array(
            F.struct(F.col("part").alias("home"), F.lit(False).alias("guest")), F.struct(guest.alias("home"), F.lit(True).alias("guest"))))
    dealt = docs.select("*", F.inline(homes)).repartition("home").withColumns(columns)
    order = Window.partitionBy("home").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    return dealt.withColumn("next", F.lead(F.struct("text", *columns)).over(order)).where("not guest").drop("part", "home", "guest", "id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the same text with its last third replaced by the
    start of the next document's, and tell how alike these and the next document are.

    ``docs`` needs doc_id and text.  Null texts are empty; a table of one document
    has itself as the next."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut))
    rows = with_next(docs, spots=spot_signatures(F.col("text"))).withColumn("edited", edited).withColumn(
        "edited_spots", spot_signatures(F.col("edited")))
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
                       likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
                       likeness(F.col("spots"), F.col("next.spots")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
