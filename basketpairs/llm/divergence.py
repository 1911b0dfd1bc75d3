"""How far the sources of a language differ in their words.

Every language keeps the terms that enough of its documents hold.  Each source's
share of every kept term, in parts of a billion with two occurrences added, is
compared with the shares of the language's other sources, and with those of the
whole language to name the terms that stand out.

Term strings are long and repeat in every task, so counting shuffles only their
64-bit digests.  The smallest and largest string of each digest that is still in
play tell whether different terms share it; such digests are split by string and
counted again.  The strings are joined back only to the rows that are returned.

Two sources are compared by the terms that both hold.  What the terms of only one
of them add follows from how many terms have which share, so no row is made for
a term that a source lacks.

Null texts, languages and sources count as ''.  A group without terms is compared
like any other; in a language without kept terms all differences are 0.  Equal
differences are ranked by name.  Repeated rows count each time, texts are read
whole, other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketpairs.llm.text import if_small, stored, whole

#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Terms of sources that a task counts before it passes them on.
WAITING_TERMS = 1_000_000

_LETTERS = bytes(b if b > 127 or chr(b) in string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def numbered_sources(docs: DataFrame) -> DataFrame:
    """`(lang, source, l, g)`: every source of every language, with numbers for the language and the source."""
    every = docs.select(whole("lang").alias("lang"), whole("source").alias("source")).distinct()
    first = Window.orderBy("lang", "source")
    return every.select("lang", "source", F.dense_rank().over(Window.orderBy("lang")).alias("l"), F.row_number().over(first).alias("g"))


def term_parts(docs: DataFrame, sources: DataFrame, digest_bits: int = 64) -> DataFrame:
    """`(l, digest, term, docs, g, n)`: the documents of each term of a language, and its occurrences `n` in the sources `g`, as each task counted them."""
    mask = (1 << digest_bits) - 1

    def table(held: dict[int, Counter], seen: dict[int, dict[int, Counter]]) -> Iterator[pa.RecordBatch]:
        for lang, docs_of in held.items():
            place = dict(zip(docs_of, count()))
            own = np.concatenate([np.fromiter(map(place.__getitem__, n), np.int64, len(n)) for n in seen[lang].values()])
            g = np.repeat(np.array(list(seen[lang]), np.int32), [len(n) for n in seen[lang].values()])
            n = np.concatenate([np.fromiter(n.values(), np.int64, len(n)) for n in seen[lang].values()])
            order, ends = np.argsort(own, kind="stable"), np.cumsum(np.bincount(own, minlength=len(place)))
            cells = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(x[order])) for x in (g, n)]
            digests = np.fromiter((xxhash.xxh64_intdigest(t) & mask for t in docs_of), np.uint64, len(place)).view(np.int64)
            rows = [np.full(len(place), lang, np.int32), digests, list(docs_of), np.fromiter(docs_of.values(), np.int64, len(place))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows), *cells], ["l", "digest", "term", "docs", "g", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), 0
        for rows in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in rows.columns)):
                terms, n = text.translate(_LETTERS).split(), seen[lang][source]
                size -= len(n)
                n.update(terms)
                size += len(n)
                held[lang].update(set(terms))
                if size >= WAITING_TERMS:
                    yield from table(held, seen)
                    held.clear()
                    seen.clear()
                    size = 0
        yield from table(held, seen)

    keys = docs.select(whole("lang").alias("lang"), whole("source").alias("source"), whole("text").cast("binary").alias("text"))
    texts = keys.join(if_small(sources), ["lang", "source"]).select("l", "g", "text")
    return texts.mapInArrow(counted, "l int, digest long, term binary, docs long, g array<int>, n array<long>")


def kept_terms(parts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The kept terms `(l, digest, split, lang_n, cells)` with their occurrences `g, n` by source, and `(digest, term)` for those that need no split.

    `split` is empty, or the term itself where its digest is shared by several terms.
    """
    often = stored(parts.groupBy("l", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents), "frequent-digests")
    kept = parts.join(if_small(stored(often.select("digest").distinct(), "distinct-digests")), "digest", "left_semi")
    ends = stored(kept.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "digest-strings")
    shared = stored(ends.where("term <> last").select("digest"), "shared-digests")

    def summed(rows: DataFrame, split: Column) -> DataFrame:
        """Cells travel together; they are added up where all cells of a term are."""
        placed = rows.select("l", "digest", split.alias("split"), "g", "n").repartition("l", "digest")
        cells = placed.select("l", "digest", "split", F.explode(F.arrays_zip("g", "n")).alias("x")).groupBy("l", "digest", "split", "x.g").agg(F.sum("x.n").alias("n"))
        return cells.groupBy("l", "digest", "split").agg(F.sum("n").alias("lang_n"), F.collect_list(F.struct("g", "n")).alias("cells"))

    apart = kept.join(shared, "digest", "left_semi")
    enough = apart.groupBy("l", "digest", F.col("term").alias("split")).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents).drop("docs")
    plain = summed(kept.join(shared, "digest", "left_anti"), F.lit(b"")).join(often.select("l", "digest"), ["l", "digest"], "left_semi")
    split = summed(apart, F.col("term")).join(enough, ["l", "digest", "split"], "left_semi")
    return plain.unionByName(split), ends.where("term = last").select("digest", "term")


def _share(n: str, total: str) -> Column:
    """A term's smoothed share in parts of a billion, at least 1, in exact whole numbers."""
    return F.expr(f"1 + (1000000000BD * CAST({n} + 2 AS DECIMAL(20, 0))) div CAST(greatest({total} + 2 * n_terms, 1) AS DECIMAL(20, 0))")


def _differ(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """`(a, b, value)` for all pairs of sources of a language, with `a < b`."""
    other = groups.select("l", F.col("g").alias("b"), F.col("least_share").alias("q0"))
    none = groups.select("l", "n_terms", F.col("g").alias("a"), F.col("least_share").alias("p0")).join(other, "l").where("a < b")
    neither = none.select("a", "b", F.expr(f"n_terms * {_differ('p0', 'q0')}").alias("value"))
    # As if no term of a source were in the other one; terms of equal share count together.
    equal = shares.groupBy("l", F.col("g").alias("a"), F.col("p"), F.col("least_share").alias("p0")).agg(F.count("*").alias("times"))
    alone = equal.join(other, "l").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.expr(f"times * ({_differ('p', 'q0')} - {_differ('p0', 'q0')})").alias("value"))
    # What changes for the terms that both hold.
    holders = shares.groupBy("l", "digest", "split").agg(F.collect_list(F.struct("g", "p", "least_share")).alias("x")).where("size(x) > 1")
    each = holders.select("x", F.explode("x").alias("s")).select("s", F.explode("x").alias("t")).where("s.g < t.g")
    p, q, p0, q0 = "s.p", "t.p", "s.least_share", "t.least_share"
    change = f"{_differ(p, q)} - {_differ(p, q0)} - {_differ(p0, q)} + {_differ(p0, q0)}"
    both = each.select(F.col("s.g").alias("a"), F.col("t.g").alias("b"), F.expr(change).alias("value"))
    return neither.unionByName(alone.groupBy("a", "b").agg(F.sum("value").alias("value"))).unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """`lang, source, part, item, value, rank` for every source of every language in `docs` (`text, lang, source`).

    Part `pair` ranks the language's other sources by how much their terms
    differ, part `term` the `top_terms` terms that are most above their share in
    the language.
    """
    sources = stored(numbered_sources(docs), "numbered-sources")
    terms, names = kept_terms(stored(term_parts(docs, sources, digest_bits), "term-parts"), min_documents)
    terms = stored(terms, "kept-terms")
    cells = terms.select("l", "digest", "split", "lang_n", F.explode("cells").alias("x")).select("l", "digest", "split", "lang_n", "x.*")
    of_lang = terms.groupBy("l").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("n_terms"))
    groups = sources.join(cells.groupBy("g").agg(F.sum("n").alias("total")), "g", "left").join(of_lang, "l", "left").na.fill(0)
    groups = stored(groups.select("*", _share("0", "total").alias("least_share")), "source-totals")
    of_source = groups.select("g", "total", "lang_total", "n_terms", "least_share")
    shares = stored(cells.join(of_source, "g").select("l", "g", "digest", "split", "least_share", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")), "term-shares")

    best = Window.partitionBy("g")
    above = shares.where("p > q").select("g", "digest", "split", F.expr(_differ("p", "q")).alias("value"))
    # Ties stay until their names are known.
    leading = stored(above.withColumn("rank", F.rank().over(best.orderBy(F.desc("value")))).where(F.col("rank") <= top_terms).drop("rank"), "leading-terms")
    named = leading.where("split = X''").join(names, "digest").unionByName(leading.where("split <> X''").withColumn("term", F.col("split")))
    by_value = best.orderBy(F.desc("value"), "item")
    listed = named.select("g", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = stored(_source_pairs(shares, groups), "source-pairs")
    both_ways = pairs.select(F.col("a").alias("g"), F.col("b").alias("other"), "value").union(pairs.select("b", "a", "value"))
    others = both_ways.join(sources.select(F.col("g").alias("other"), F.col("source").alias("item")), "other").select("g", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return others.unionByName(listed).join(sources, "g").select("lang", "source", "part", "item", "value", "rank")
