"""Which records mean the same book, and which books fit a request.

Titles, authors and ISBNs are typed by hand.  Here they are compared by their words,
whatever the case, order and punctuation, and by the number inside the ISBN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.batch import materialize
from lendlake.operators.common import top_per
from lendlake.operators.components import connected_components
from lendlake.sources.tables import KEYS, Library

# Books whose words differ only are linked if they share more than 4 of 5 words.
SHARED, OF = 4, 5


def words_of(*texts: str) -> Column:
    """The distinct words (letters and digits) of some text columns in lower case, sorted."""
    text = F.concat_ws(" ", *texts)
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


def isbn_number(isbn: Column) -> Column:
    """The first twelve digits of an ISBN as a 13-digit one, without its check digit;
    NULL if the text is no ISBN.  Blanks and hyphens don't matter."""
    plain = F.regexp_replace(isbn, r"(?U)[\s-]", "")
    return (F.when(plain.rlike(r"^[0-9]{13}$"), F.substring(plain, 1, 12))
            .when(plain.rlike(r"^[0-9]{9}[0-9Xx]$"), F.concat(F.lit("978"), F.substring(plain, 1, 9))))


def choices(words: Column, k: Column) -> Column:
    """One number for every choice of ``k`` of some hashed words, whatever their order."""
    none = F.array(F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key")))

    def add(found, word):
        return F.concat(found, F.transform(F.filter(found, lambda c: c["n"] < k), lambda c: F.struct(
            (c["n"] + 1).alias("n"), c["key"].bitwiseXOR(word).alias("key"))))

    return F.transform(F.filter(F.aggregate(words, none, add), lambda c: c["n"] == k), lambda c: c["key"])


def comparable_word_sets(sets: DataFrame) -> DataFrame:
    """Pairs of rows (node, words), as ``a_`` and ``b_`` columns, among which are all that share more
    than ``SHARED`` of ``OF`` words.

    Words are put in order, rarest first.  Of two such sets the smaller has at most one word in
    nine that the other lacks, and the larger fewer than one in five.  So both have the same
    ``k`` words among their first ``k`` and as many more as they may lack.  Only sets with
    such a choice of words in common are compared: four words, or one in long sets, which have
    too many choices.  Every word also flips one of 64 bits, so sets that differ in more
    bits than they may in words are told apart without a look at the words.
    Sets of fewer than five words have no partner but themselves.
    Words are compared by their 64-bit hashes.
    """
    each = materialize(sets.withColumn("n", F.size("words")).filter(F.col("n") >= OF)
                       .select("node", "n", F.explode("words").alias("word")))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    ordered = materialize(each.join(counts, "word").groupBy("node", "n").agg(
        F.array_sort(F.collect_list(F.struct("seen", F.xxhash64("word").alias("word")))).alias("_w")).select(
        "node", "n", F.col("_w.word").alias("words"))
        .withColumn("bits", F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, int(w & 63)))")))
    n = F.col("n")
    least = F.floor(n * SHARED / OF).cast("int") + 1  # words shared with any partner, and its least size
    least_as_smaller = F.floor(n * (2 * SHARED) / (SHARED + OF)).cast("int") + 1

    def k(size):  # by the size of the smaller set
        return F.when(size <= 25, 4).otherwise(1)

    def first(shared, k):
        return choices(F.slice("words", F.lit(1), n - shared + k), k)

    as_larger = F.when(k(n) == k(least), first(least, k(n))).otherwise(
        F.concat(first(least, k(n)), first(least, k(least))))
    a, b = (ordered.select(F.explode(keys).alias("key"), *[F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "bits")])
            for side, keys in (("a", first(least_as_smaller, k(n))), ("b", as_larger)))
    # Of all words, those that only one set has are fewer than (OF - SHARED) / OF.
    differ = (F.col("a_n") + F.col("b_n")) * (OF - SHARED)
    near = a.join(b, "key").filter(
        (F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) * (OF + SHARED) < differ)
        & (F.col("a_n") * OF > F.col("b_n") * SHARED)
        & ((F.col("a_n") < F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a_node") < F.col("b_node"))))
    ).select("a_node", "b_node").distinct()
    for side in "ab":
        near = near.join(ordered.select(*[F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "words")]), f"{side}_node")
    return near


def similar_word_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of rows (node, words) that share more than ``SHARED`` of ``OF`` words."""
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return (comparable_word_sets(sets).filter(shared * OF > (F.col("a_n") + F.col("b_n") - shared) * SHARED)
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))


def group_works(lib: Library) -> DataFrame:
    """The work that every book belongs to: books are one work if they are linked, directly or
    through others, by words in common or by the same number in their ISBNs.

    ``work_id`` is the smallest ISBN of the work, ``copies`` its books and
    ``available_copies`` those on the shelf.  Books with the same words are one node from
    the start, so many copies of one title cost no more than one, and only nodes
    that have links take part in the search for works.
    """
    number = F.coalesce(isbn_number(F.col("isbn")), F.concat(F.lit("="), "isbn"))
    books = lib.books.filter("isbn IS NOT NULL").select(
        "isbn", "availability_status", words_of("title", "author").alias("words"), number.alias("number"))
    same_words = materialize(books.filter(F.size("words") > 0).groupBy("words").agg(F.min("isbn").alias("node")))
    placed = materialize(books.join(same_words, "words", "left").select(
        "isbn", "availability_status", "number", F.coalesce("node", "isbn").alias("node")))
    same_number = (placed.groupBy("number").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                   .filter("a <> b").select("number", "a"))
    links = placed.join(same_number, "number").select("a", F.col("node").alias("b")).union(similar_word_sets(same_words))
    found = materialize(placed.join(connected_components(links), "node", "left").select(
        "isbn", F.coalesce("component", "node").alias("work_id"), "availability_status"))
    sizes = found.groupBy("work_id").agg(F.count(F.lit(1)).alias("copies"), F.count(
        F.when(F.col("availability_status") == "Available", 1)).alias("available_copies"))
    return found.join(sizes, "work_id").select("isbn", "work_id", "copies", "available_copies")


REFERRING = ("loans", "book_reservations", "book_reviews")


def repair_isbn_references(lib: Library) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Point rows that spell a stored ISBN differently to the stored book.

    Returns (repaired, lost, tables): what was changed, the rows that still match no
    book, and the three referring tables in full.  A row is changed if no book has exactly its ISBN
    and exactly one has the same number.  What to change is decided once per spelling,
    not per row.
    """
    stored = lib.books.select("isbn").distinct()
    unique = (stored.withColumn("number", isbn_number(F.col("isbn"))).filter("number IS NOT NULL")
              .groupBy("number").agg(F.min("isbn").alias("_new"), F.count(F.lit(1)).alias("_n"))
              .filter("_n = 1").drop("_n"))
    repaired, lost, tables = [], [], {}
    for name in REFERRING:
        table, key = lib.table(name), KEYS[name]
        unknown = table.select("book_id").distinct().join(
            stored.withColumnRenamed("isbn", "book_id"), "book_id", "left_anti")
        spelt = materialize(unknown.withColumn("number", isbn_number(F.col("book_id")))
                            .join(unique, "number", "left").select("book_id", "_new"))
        tables[name] = (table.join(spelt.filter("_new IS NOT NULL"), "book_id", "left")
                        .withColumn("book_id", F.coalesce("_new", "book_id")).select(*table.columns))
        rows = table.join(spelt, "book_id").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.col("book_id").alias("old_book_id"),
            F.col("_new").alias("new_book_id"))
        repaired.append(rows.filter("new_book_id IS NOT NULL"))
        lost.append(rows.filter("new_book_id IS NULL").drop("new_book_id"))
    return (repaired[0].union(repaired[1]).union(repaired[2]), lost[0].union(lost[1]).union(lost[2]), tables)


def search_index(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(works, weights) for searches by words: one row per title and author with the hashes of
    its words, numbered ``work`` in order of title and author, and the weight of every
    word.  A word weighs ln(all works / works with it), so rare words count more."""
    works = materialize(books.groupBy("title", "author").agg(F.min("isbn").alias("isbn"))
                        .withColumn("words", words_of("title", "author"))
                        .repartitionByRange("title", "author").sortWithinPartitions("title", "author")
                        .withColumn("work", F.monotonically_increasing_id())
                        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))
    total = works.count()
    weights = works.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_n")).select(
        "word", F.log(F.lit(float(total)) / F.col("_n")).alias("weight"))
    return works.drop("words"), weights


def shared_terms() -> Column:
    """Those of an asked book's ``terms`` that are among a work's ``hashes``."""
    return F.filter("terms", lambda term: F.array_contains("hashes", term["hash"]))


def weight(terms: Column | str) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term["weight"])


def works_by_two_words(works: DataFrame, asks: DataFrame, start: int, end: int) -> DataFrame:
    """(ask, work, score) of works whose second rarest word in common with an asked book is
    from ``start`` to before ``end`` in its ``terms``, which begin with the rarest."""
    pairs = (works.select("work", "hashes", F.posexplode("hashes").alias("at", "one"))
             .select("work", "hashes", F.explode(F.transform(
                 F.slice("hashes", F.col("at") + 2, F.size("hashes")),
                 lambda other: other.bitwiseXOR(F.col("one")))).alias("pair")))
    wanted = asks.select("ask", "terms", F.explode(F.flatten(F.transform(
        F.slice("terms", start + 1, end - start), lambda term, i: F.transform(
            F.slice("terms", F.lit(1), i + start), lambda rarer: rarer["hash"].bitwiseXOR(term["hash"])))))
        .alias("pair"))
    rarest = [F.get("shared", F.lit(i))["hash"] for i in (0, 1)]
    return (pairs.join(wanted, "pair").select("ask", "work", "pair", shared_terms().alias("shared"))
            .filter(F.col("pair") == rarest[0].bitwiseXOR(rarest[1]))
            .select("ask", "work", F.round(weight("shared"), 6).alias("score")).filter("score > 0"))


def closest_works(lib: Library, requests: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` works of the catalogue for every request (request_id, title, author): those whose
    words in common with it weigh most.

    Works are looked up by two words at once, from the rarest words on: first the pairs
    among three words, then those with more.  A work is met once, by the two rarest words
    it shares.  A request is done once its last place scores more than works with
    only one of the words so far could.  Of works that share a single word, the first
    few by title are enough.  Equal requests are answered once.
    """
    works, weights = search_index(lib.books)
    asked = materialize(requests.select("request_id", words_of("title", "author").alias("words")))
    asks = asked.groupBy("words").agg(F.min("request_id").alias("ask"))
    terms = F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False)
    weighed = materialize(
        asks.select("ask", F.explode("words").alias("word")).join(weights, "word").filter("weight > 0")
        .groupBy("ask").agg(terms.alias("terms")).select("ask", F.transform("terms", lambda term: F.struct(
            term["weight"].alias("weight"), F.xxhash64(term["word"]).alias("hash"))).alias("terms")))

    def top(scored: DataFrame) -> DataFrame:
        return materialize(top_per(scored, "ask", [F.desc("score"), F.asc("work")], best))

    def still_open(found: DataFrame, others: Column) -> DataFrame:
        """Requests for which works that score ``others`` at most could still get a place."""
        last = found.filter(F.col("rank") == best).select("ask", F.col("score").alias("_last"))
        return weighed.join(last, "ask", "left").filter(
            F.col("_last").isNull() | (F.col("_last") <= others + 1e-5)).drop("_last")

    found, open_, start, end = None, weighed, 0, 3
    while found is None or open_.limit(1).count():
        scored = works_by_two_words(works, open_, start, end)
        found = top(scored if found is None else scored.union(found.drop("rank")))
        # Works not met so far have at most one of the words before ``end``.
        others = F.col("terms")[0]["weight"] + weight(F.slice("terms", end + 1, 1 << 30))
        open_ = materialize(still_open(found, others).filter(F.size("terms") > end))
        start, end = end, 2 * end

    single = materialize(still_open(found, F.col("terms")[0]["weight"]))
    words = single.select(F.explode("terms.hash").alias("hash")).distinct()
    first = top_per(works.select("work", F.explode("hashes").alias("hash")).join(words, "hash", "left_semi"),
                    "hash", [F.asc("work")], best).select("hash", "work")
    alone = (single.select("ask", "terms", F.explode("terms.hash").alias("hash")).join(first, "hash")
             .join(works.select("work", "hashes"), "work").select("ask", "work", shared_terms().alias("shared"))
             .filter(F.size("shared") == 1)
             .select("ask", "work", F.round(weight("shared"), 6).alias("score")).filter("score > 0"))
    found = top(found.drop("rank").union(alone))
    return (asked.join(asks, "words").join(found, "ask").join(works, "work")
            .select("request_id", "rank", "title", "author", "isbn", "score"))


def match_requests_to_catalogue(lib: Library) -> DataFrame:
    """The ten works of the catalogue closest to each book that librarians approved for buying."""
    return closest_works(lib, lib.desk_requests.filter(F.col("action") == "approve_book"))
