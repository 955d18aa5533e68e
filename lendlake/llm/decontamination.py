"""Find benchmark questions in documents, also with other numbers and names.

Both sides are cut into words (runs of letters and digits) and windows of words
become templates: words with digits turn into ``<num>``, units after them into
``<unit>``, capitalised words into ``<name>``, others are lower-cased.  Equal
template windows are found by a hash join.  A match counts only if the slots
agree: one value of the question must stand for one value in the document
throughout an occurrence of the question.  A document may hold it several times
with other values.

Questions that are short or full of numbers and names get longer windows, or keep
their own values where even those hold too few other words.

Templates are made where they can match only: every benchmark window names its
longest pair of neighbouring literal words as its anchor, and a document window is
built around each pair that is an anchor.  No match is lost by that, as equal templates hold equal
literal words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import checkpointed

WINDOW = 8
# A window needs this many literal words; fewer would match unrelated text, and
# more than half of a window's words always include two neighbours.
LITERALS = 5
# Benchmark anchors (16 bytes each) that are sent to all tasks; more are joined
# by a shuffle, with the same result.
BROADCAST_ANCHORS = 1_000_000
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre "
         "metres mg g kg oz lb lbs gram grams kilogram kilograms pound pounds ounce ounces ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years mph percent dollar dollars euro euros cent "
         "cents degree degrees").split()
SLOTS = ("<num>", "<unit>", "<name>")


def words_of(text: Column) -> Column:
    return F.split(text, r"[^\p{L}\p{N}]+")


def template(words: Column) -> Column:
    """Typed placeholders and lower-case literals for an array of words."""
    number = r"[0-9]"
    return F.transform(words, lambda w, i: F.when(w.rlike(number), "<num>")
                       .when(w.rlike(r"^\p{Lu}\p{Ll}"), "<name>")
                       .when(F.lower(w).isin(UNITS) & F.get(words, i - 1).rlike(number), "<unit>")
                       .otherwise(F.lower(w)))


def _anchored(windows: DataFrame, made: Column) -> DataFrame:
    """``windows`` with their ``template`` ``made`` of ``item_words``, its number of ``literals``, and
    ``anchor`` (hash of the longest two neighbouring literal words) and ``anchor_at`` (its place)."""
    windows = windows.withColumn("item_words", F.slice("w", F.col("item_at") + 1, F.col("length"))).withColumn("template", made)
    pairs = F.transform(F.sequence(F.lit(0), F.col("length") - 2), lambda i: F.struct(
        F.length(F.concat(F.get("template", i), F.get("template", i + 1))).alias("size"), i.alias("place"),
        F.get("template", i).alias("first"), F.get("template", i + 1).alias("second")))
    longest = F.array_max(F.filter(pairs, lambda p: ~p["first"].isin(*SLOTS) & ~p["second"].isin(*SLOTS)))
    return (windows.withColumn("longest", longest).where("longest is not null")
            .select("item", "item_id", "item_at", "length", "item_words", "template",
                    F.size(F.filter("template", lambda t: ~t.isin(*SLOTS))).alias("literals"),
                    F.xxhash64("longest.first", "longest.second").alias("anchor"),
                    F.col("longest.place").alias("anchor_at")))


def benchmark_windows(benchmark: DataFrame, words: int, literals: int) -> DataFrame:
    """``item_id``, ``item_at``, ``length``, ``exact``, ``item_words``, ``template``, ``anchor`` and
    ``anchor_at`` of every window of ``words`` words with enough literals.

    Items without one get the shortest longer windows that have enough, or one of
    the whole item if it is shorter.  If there are none either, their windows are
    ``exact``: the item's own words without placeholders.
    """
    items = checkpointed(benchmark.select("item_id", F.filter(words_of(F.col("text")), lambda w: w != "").alias("w"))
                         .where(F.size("w") >= 2).distinct().withColumn("item", F.xxhash64("item_id", "w")))
    least = F.least(F.size("w"), F.lit(words))
    spans = items.select("*", F.explode(F.sequence(F.lit(0), F.size("w") - least)).alias("item_at"), least.alias("length"))
    typed = template(F.col("item_words"))
    usual = checkpointed(_anchored(spans.where(F.size("w") >= words), typed).where(F.col("literals") >= literals))
    lengths = F.explode(F.sequence(F.col("length"), F.size("w") - F.col("item_at"))).alias("length")
    longer = _anchored(spans.join(usual, "item", "left_anti").select("item", "item_id", "w", "item_at", lengths), typed)
    columns = [c for c in usual.columns if c not in ("item", "item_at")]
    longer = checkpointed(longer.where(F.col("literals") >= literals).groupBy("item", "item_at")
                          .agg(F.min_by(F.struct(*columns), "length").alias("best"))
                          .select("item", "item_at", "best.*").select(*usual.columns))
    found = usual.union(longer)
    exact = _anchored(spans.join(found, "item", "left_anti"), F.transform("item_words", lambda w: F.lower(w)))
    return (found.withColumn("exact", F.lit(False)).union(exact.withColumn("exact", F.lit(True)))
            .drop("item", "literals"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW,
                           literals: int = LITERALS) -> DataFrame:
    """``doc_id``, ``item_id``, ``matched_windows``, ``item_windows`` for every document that
    holds at least one template window of a benchmark item with consistent slots.

    NULL texts and those of a single word match nothing, on either side.
    Documents equal in id and text count as one; different texts under one id get rows
    each; ids may be NULL; other columns are ignored.
    """
    return _leaks(docs, benchmark, words, literals).drop("digest")


def clean_documents(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW,
                    literals: int = LITERALS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question.  Rows are told apart by id and text,
    so a leaking one takes no other with it that has the same id or none."""
    leaks = _leaks(docs, benchmark, words, literals).select(F.col("doc_id").alias("leak_id"), "digest").distinct()
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks.leak_id) & (F.xxhash64("text") == leaks.digest), "left_anti")


def _leaks(docs: DataFrame, benchmark: DataFrame, words: int, literals: int) -> DataFrame:
    """The rows of ``contaminated_documents`` with a hash of the text, ``digest``."""
    if not words / 2 < literals <= words:
        raise ValueError("literals must be more than half of words")
    wanted = checkpointed(benchmark_windows(benchmark, words, literals))
    anchors = checkpointed(wanted.groupBy("anchor").agg(F.collect_set(F.struct("anchor_at", "length", "exact")).alias("places")))
    if anchors.count() <= BROADCAST_ANCHORS:
        anchors = F.broadcast(anchors)
    lower = F.transform("w", lambda w: F.lower(w))
    neighbours = F.zip_with("lower", F.slice("lower", 2, F.size("lower")), lambda a, b: F.xxhash64(a, b))
    spread = (docs.where("text is not null")
              .select("doc_id", F.xxhash64("text").alias("digest"), words_of(F.col("text")).alias("w"))
              .select("doc_id", "digest", "w", lower.alias("lower"))
              .select("doc_id", "digest", "w", F.posexplode(neighbours).alias("at", "anchor")))
    near = (spread.join(anchors, "anchor")
            .select("doc_id", "digest", "w", "at", F.inline("places"))
            .withColumn("start", F.col("at") - F.col("anchor_at"))
            .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("w")))
            .select("doc_id", "digest", "start", "exact", F.slice("w", F.col("start") + 1, F.col("length")).alias("doc_words")))
    made = F.when(F.col("exact"), F.transform("doc_words", lambda w: F.lower(w))).otherwise(template(F.col("doc_words")))
    hits = (near.withColumn("template", made)
            .join(wanted.select("item_id", "item_at", "template", "item_words"), "template"))
    pairs = F.filter(F.arrays_zip("template", "item_words", "doc_words"), lambda p: p["template"].isin(*SLOTS))
    key = ["doc_id", "digest", "item_id", "occurrence"]
    hits = checkpointed(hits.select(*key[:3], (F.col("start") - F.col("item_at")).alias("occurrence"),
                                    "item_at", pairs.alias("pairs")).distinct())
    clashing = (hits.select(*key, F.inline("pairs"))
                .groupBy(*key, "template", "item_words")
                .agg(F.min("doc_words").alias("low"), F.max("doc_words").alias("high"))
                .where("low <> high").groupBy(*key).agg(F.collect_set("item_words").alias("clashing")))
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"c.{c}")) for c in key]
    sound = (hits.alias("h").join(clashing.alias("c"), same, "left")
             .where(F.col("clashing").isNull()
                    | ~F.arrays_overlap(F.col("pairs.item_words"), F.col("clashing"))))
    totals = wanted.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    return (sound.groupBy("h.doc_id", "h.digest", "h.item_id")
            .agg(F.countDistinct("item_at").alias("matched_windows")).alias("l")
            .join(totals.alias("t"), F.col("l.item_id").eqNullSafe(F.col("t.item_id")))
            .select("doc_id", "digest", "l.item_id", "matched_windows", "item_windows"))
