"""Benchmark passages in training documents, found with a positional inverted index.

The index is a written table of postings `(term, doc_id, pos)` for the terms that
the benchmark uses, over every document.  Each benchmark window (ten consecutive
words, or a whole shorter item) is looked up from its two rarest terms: their
postings, shifted by the term's place in the window, meet at the window's start.
What is left is checked against the postings that its documents have of all other
terms.  Looking up rare terms first keeps very frequent words, and most documents,
out of the search until few places are left.

Passages with added or exchanged words are found by proximity: all words
of a window, in any order, with at most half as many other words between them.

Texts are read whole, however long; other columns are ignored, and an empty table
gives an empty result.  Null texts have no words.  Items without words match nothing.  Items with equal
texts all match.  Items without an id are found and count as items, but have no
name in the list.  A repeated document row gets the result of its `doc_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketpairs.llm.text import NOT_WORD, if_small, lower_ascii, stored, whole

WINDOW_WORDS = 10


def _terms(text: str) -> Column:
    """The lower-case words of a text, then one empty term whose position is the number of words."""
    spaced = F.regexp_replace(lower_ascii(whole(text)), NOT_WORD, " ")
    return F.split(F.concat(F.ltrim(F.rtrim(spaced)), F.when(F.trim(spaced) == "", "").otherwise(" ")), " ")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """`(window, length, items, terms)`: the distinct windows of all items and the items that hold them."""
    item = F.struct(F.col("item_id"), F.xxhash64("text").alias("text_hash"))
    terms = benchmark.select(item.alias("item"), _terms("text").alias("t")).select("item", F.slice("t", F.lit(1), F.size("t") - 1).alias("t")).where(F.size("t") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("t") - size + 1))
    windows = terms.select("item", F.explode(F.transform(starts, lambda i: F.slice("t", i, F.lit(size)))).alias("terms"))
    by_terms = windows.groupBy("terms").agg(F.collect_set("item").alias("items"))
    return by_terms.select(F.xxhash64("terms").alias("window"), F.size("terms").alias("length"), "items", "terms")


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings `(term, doc_id, pos)` of the `vocabulary` terms in all documents, and each document's length as the place of the empty term."""
    return docs.select("doc_id", F.posexplode(_terms("text")).alias("pos", "term")).join(if_small(vocabulary), "term").select("term", "doc_id", "pos")


def _window_terms(windows: DataFrame, index: DataFrame) -> DataFrame:
    """`(window, length, term, offset, rank)`: each window's terms, the rarest in the documents first."""
    frequency = index.groupBy("term").count()
    placed = windows.select("window", "length", F.posexplode("terms").alias("offset", "term")).join(frequency, "term", "left")
    order = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "offset")
    return placed.select("window", "length", "term", "offset", F.row_number().over(order).alias("rank"))


def _postings_of(index: DataFrame, places: DataFrame) -> DataFrame:
    """The postings of the documents that `places` names."""
    return index.join(if_small(stored(places.select("doc_id").distinct(), "documents-to-verify")), "doc_id", "left_semi")


def phrase_matches(windows: DataFrame, index: DataFrame) -> DataFrame:
    """`(doc_id, window, start, length)` for every exact occurrence of a window."""
    terms = stored(_window_terms(windows, index), "window-terms")
    shifted = lambda r: index.join(if_small(terms.where(F.col("rank") == r)), "term").select("doc_id", "window", "length", (F.col("pos") - F.col("offset")).alias("start"))
    first, second = shifted(1), shifted(2).drop("length")
    met = first.join(second, ["doc_id", "window", "start"], "left_semi").unionByName(first.where("length = 1"))
    places = stored(met.where("start >= 0"), "phrase-candidates")
    rest = terms.where("rank > 2").select("window", "term", "offset")
    wanted = places.where("length > 2").join(rest, "window").select("doc_id", "window", "start", "length", "term", (F.col("start") + F.col("offset")).alias("pos"))
    found = wanted.join(_postings_of(index, places), ["doc_id", "pos", "term"], "left_semi").groupBy("doc_id", "window", "start", "length").count()
    return found.where(F.col("count") == F.col("length") - 2).drop("count").unionByName(places.where("length <= 2"))


def proximity_matches(windows: DataFrame, index: DataFrame, slop: int | Column = 5) -> DataFrame:
    """`(doc_id, window, pos)`: places of a window's rarest term with all its other terms, in any order, within `slop` more words than the window has.

    A term that the window holds several times must be there as often.
    """
    reach = (F.col("length") + slop).cast("int")
    of_window = Window.partitionBy("window")
    each = _window_terms(windows, index).groupBy("window", "length", "term").agg(F.count("*").alias("times"), F.min("rank").alias("rank"))
    terms = stored(each.select("window", reach.alias("reach"), "length", "term", "times", F.row_number().over(of_window.orderBy("rank")).alias("rank"), F.count("*").over(of_window).alias("kinds")), "near-terms")
    postings = lambda r: index.join(if_small(terms.where(F.col("rank") == r)), "term").select("doc_id", "window", "length", "reach", "kinds", "pos", F.floor(F.col("pos") / F.col("reach")).alias("block"))
    # Only places with the second rarest term in reach are looked at word by word.
    first = postings(1)
    around = first.withColumn("block", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)))
    second = postings(2).select("doc_id", "window", "block", F.col("pos").alias("other"))
    met = around.join(second, ["doc_id", "window", "block"]).where(F.abs(F.col("pos") - F.col("other")) < F.col("reach"))
    place = ["doc_id", "window", "kinds", "reach", "pos"]
    anchors = stored(met.select(*place).unionByName(first.where("kinds = 1").select(*place)).distinct(), "near-candidates")
    near = anchors.select("*", F.explode(F.expr("sequence(pos - reach + 1, pos + reach - 1)")).alias("at"))
    held = near.join(_postings_of(index, anchors).withColumnRenamed("pos", "at"), ["doc_id", "at"]).join(if_small(terms.select("window", "term", "times")), ["window", "term"])
    of_term = held.groupBy(*place, "term", "times").agg(F.sort_array(F.collect_list("at")).alias("at"))
    of_place = of_term.groupBy(*place).agg(F.collect_list(F.struct("times", "at")).alias("held")).where("size(held) = kinds")
    # A span that holds all terms can be moved to start at one of their words.
    full = F.expr("""exists(flatten(held.at), s -> s <= pos AND s > pos - reach
        AND forall(held, t -> coalesce(get(filter(t.at, a -> a >= s), cast(t.times AS INT) - 1) < s + reach, false)))""")
    return of_place.where(full).select("doc_id", "window", "pos")


def _items_in(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """`(doc_id, item_ids, n_items)`: the items whose windows a document matches, as sorted strings."""
    in_doc = matches.select("doc_id", "window").distinct().join(windows.select("window", F.explode("items").alias("item")), "window").select("doc_id", "item").distinct()
    return in_doc.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.col("item.item_id").cast("string"))).alias("item_ids"), F.count("*").alias("n_items"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """`doc_id, n_words, n_hit, item_ids, n_items, near_item_ids, near_places` per document; `docs` has `doc_id, text`, `benchmark` has `item_id, text`.

    `n_hit` counts the words inside any occurrence of a window, `item_ids` are
    the items with such windows as sorted strings.  `near_item_ids` are the items
    with windows found by proximity, exact ones included, and `near_places` the
    places of these windows' rarest words, counted from 0.
    """
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    vocabulary = stored(windows.select(F.explode("terms").alias("term")).union(docs.sparkSession.sql("SELECT ''")).distinct(), "vocabulary")
    index = stored(positional_index(docs, vocabulary), "positional-index")
    matches = stored(phrase_matches(windows, index), "phrase-matches")
    by_start = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = matches.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    covered = ends.select("doc_id", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(by_start), "start"))).alias("n"))
    hits = covered.groupBy("doc_id").agg(F.sum("n").alias("n_hit"))
    items = _items_in(matches, windows)
    close = stored(proximity_matches(windows, index, slop=F.floor(F.col("length") / 2)), "proximity-matches")
    near_items = _items_in(close, windows).select("doc_id", F.col("item_ids").alias("near_item_ids"))
    near = near_items.join(close.groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("near_places")), "doc_id")
    lengths = index.where("term = ''").groupBy("doc_id").agg(F.max("pos").cast("long").alias("n_words"))
    found = hits.join(items, "doc_id").join(near, "doc_id", "full")
    none = F.array().cast("array<string>")
    return lengths.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"), F.coalesce("near_places", F.array().cast("array<int>")).alias("near_places"),
    )
