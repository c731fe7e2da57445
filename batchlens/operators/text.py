"""Text-corpus analytics: word counts, stop-word exclusion, co-occurrence pairs and
stripes, relative frequencies and per-file vocabularies.

Nothing is lower-cased or stemmed unless a rule says so; tokens compare exactly.

Co-occurrence is quadratic in the number of distinct words of a line, so the pair
jobs are built to keep that work spread and small:

1. Identical lines are collapsed first, with partial counts before the shuffle, so a
   boilerplate line repeated a million times is expanded once and weighted.
2. Each line becomes the numbers of its words with their in-line counts ``tf``; the pairs
   of a line are ``tf(a) * tf(b)`` for every two different words, which equals
   counting every pair of positions holding different tokens.
3. A long line is cut into chunks of ``chunk_size`` left-hand words. Each chunk is
   its own row, and the rows are spread round-robin before the expansion, so one
   huge line is expanded by many tasks.
4. Only pairs with ``a < b`` are formed. A task sums those of many lines and sends packed
   counts (see ``pair_counts``); the symmetric matrix is mirrored afterwards.

Explosions use ``explode_outer`` followed by a null filter. For an ``explode`` of
an array column computed in an earlier projection, the optimizer infers a
non-empty-array filter and pushes it below that projection (for the pair jobs, below
the line aggregation), where it evaluates the whole tokenizer a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.tokenize import tokenize, with_token_frequencies
from batchlens.operators.pair_counts import best_neighbors, count_pairs, count_stripes, numbered_lines, with_words
from batchlens.operators.relational import BROADCAST_MAX_ROWS, broadcast_if_small, estimated_distinct, top_k_per_group
from batchlens.sources.tables import materialize
from batchlens.sources.text import word_list

Rule = str | Callable[[Column | str], Column]

# Left-hand words expanded per row of a line; bounds the pairs one row can emit.
CHUNK_SIZE = 256


def tokens(lines: DataFrame, rule: Rule = "nonword", line_col: str = "line",
           keep: Iterable[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns plus ``word``."""
    return (lines.select(*keep, F.explode_outer(tokenize(line_col, rule)).alias("word"))
            .filter(F.col("word").isNotNull()))


def tokenize_lines(lines: DataFrame, rule: Rule = "nonword", id_col: str = "line_id",
                   line_col: str = "line") -> DataFrame:
    """One row per token occurrence with its line id and 0-based position:
    ``line_id, pos, word``."""
    return (lines.select(id_col, F.posexplode_outer(tokenize(line_col, rule)).alias("pos", "word"))
            .filter(F.col("word").isNotNull())
            .select(id_col, F.col("pos").cast("int"), "word"))


def word_count(lines: DataFrame, rule: Rule = "nonword", exclude: DataFrame | None = None,
               line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct token: ``word, n``.

    ``exclude`` is a one-column word set (``word``) of tokens to drop, compared
    exactly. The count is aggregated first and the anti-join runs on distinct words;
    the word set is broadcast when its counted size is small.
    """
    counts = tokens(lines, rule, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if exclude is None:
        return counts
    return counts.join(broadcast_if_small(exclude.select("word")), "word", "left_anti")


def stop_words(stop_lines: DataFrame, column: str = "line") -> DataFrame:
    """The trimmed, distinct word set of a stop-list table (``word``)."""
    return word_list(stop_lines, column)


def word_count_excluding(lines: DataFrame, stop_lines: DataFrame, rule: Rule = "nonword") -> DataFrame:
    """Token counts without the tokens equal to a stop-list entry."""
    return word_count(lines, rule, exclude=stop_words(stop_lines))


def expansion_partitions(spark) -> int:
    """Partitions for the pair expansion: the session's shuffle parallelism.

    The deduplicated lines are small, so adaptive execution would coalesce them into
    very few partitions, while the pairs they expand into are quadratic in line
    length. An explicit repartition keeps the expansion spread over the cluster.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def _explode(col: Column | str, alias: str) -> Column:
    """``explode_outer`` plus a null filter by the caller: unlike ``explode`` it lets
    the optimizer infer no non-empty filter, which would otherwise be pushed below
    the line aggregation and recompute the word arrays before the shuffle."""
    return F.explode_outer(col).alias(alias)


def cooccurrence_pairs(lines: DataFrame, rule: Rule = "nonword", stop: DataFrame | None = None,
                       chunk_size: int = CHUNK_SIZE, line_col: str = "line") -> DataFrame:
    """Ordered pairs of different words on the same line: ``word, neighbor, n``.

    ``n(a, b)`` is the sum over lines of ``tf(a) * tf(b)``; the matrix is symmetric
    with an empty diagonal. With ``stop`` (a ``word`` set), stop words are removed
    from every line before pairing.
    """
    upper, words = _unordered_pairs(lines, rule, stop, chunk_size, line_col)
    return _both_orders(with_words(upper, words, x="x_word", y="y_word"), "x_word", "y_word")


def _both_orders(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """The symmetric matrix ``word, neighbor, n`` of pairs that are listed once."""
    return pairs.select(F.inline(F.array(
        F.struct(F.col(x).alias("word"), F.col(y).alias("neighbor"), "n"),
        F.struct(F.col(y).alias("word"), F.col(x).alias("neighbor"), "n"))))


def _unordered_pairs(lines: DataFrame, rule: Rule, stop: DataFrame | None, chunk_size: int,
                     line_col: str, least: int = 1) -> tuple[DataFrame, DataFrame]:
    """``cooccurrence_pairs`` with one row for both orders of a pair, ``x, y, n`` with ``x < y``, and the words
    ``word, number`` that these numbers stand for, in binary order. Pairs with ``n < least`` are left out."""
    numbered, words, bound = numbered_lines(lines, rule, stop, line_col)
    return count_pairs(numbered, bound, chunk_size, expansion_partitions(lines.sparkSession), least), words


def cooccurrence_marginals(lines: DataFrame, rule: Rule = "nonword", line_col: str = "line") -> DataFrame:
    """Row sums of the co-occurrence matrix, ``word, total``, without forming pairs:
    a word's total over a line is ``tf * (tokens in the line - tf)``. Only words and
    partial sums are shuffled, never lines."""
    rows = with_token_frequencies(lines.select(tokenize(line_col, rule).alias("tokens")), "tokens", "words")
    return (rows.select(F.size("tokens").alias("line_tokens"), _explode("words", "a"))
            .filter(F.col("a").isNotNull())
            .groupBy(F.col("a.word").alias("word"))
            .agg(F.sum(F.col("a.tf").cast("long") * (F.col("line_tokens") - F.col("a.tf"))).alias("total"))
            .filter(F.col("total") > 0))


def relative_frequencies_from_pairs(pairs: DataFrame, marginals: DataFrame | None = None) -> DataFrame:
    """``n(a, b) / sum over x of n(a, x)`` for every pair: ``word, neighbor, frequency``.

    Each word is divided by its own total. The totals are joined rather than
    computed with a window, so a frequent word's neighbours are not gathered in one
    task: adaptive execution broadcasts the totals when they measure small and
    splits a skewed word's partition otherwise.
    """
    if marginals is None:
        marginals = pairs.groupBy("word").agg(F.sum("n").alias("total"))
    return pairs.join(marginals, "word").select(
        "word", "neighbor", (F.col("n") / F.col("total")).cast("double").alias("frequency"))


def relative_frequencies(lines: DataFrame, rule: Rule = "nonword", line_col: str = "line") -> DataFrame:
    """Relative co-occurrence frequency of every (word, neighbor) pair."""
    return relative_frequencies_from_pairs(cooccurrence_pairs(lines, rule, line_col=line_col),
                                           word_totals(lines, rule, line_col))


def word_totals(lines: DataFrame, rule: Rule = "nonword", line_col: str = "line") -> DataFrame:
    """``cooccurrence_marginals``, stored, and sent to all tasks where they are few: joined
    any other way, every pair would be shuffled."""
    return broadcast_if_small(materialize(cooccurrence_marginals(lines, rule, line_col), purpose="word_totals"))


def top_neighbors(lines: DataFrame, k: int = 5, rule: Rule = "nonword", line_col: str = "line") -> DataFrame:
    """The ``k`` most likely neighbours of each word: ``word, rank, neighbor, frequency``.

    Ranked by pair count (equal counts mean equal frequencies), ties by neighbour.
    """
    numbered, words, bound = numbered_lines(lines, rule, None, line_col)
    # Numbers follow the order of the words, so ties can be settled before the words are looked up.
    best = best_neighbors(numbered, bound, CHUNK_SIZE, expansion_partitions(lines.sparkSession), k)
    return with_words(best, words, x="word", y="neighbor").select(
        "word", "rank", "neighbor", (F.col("n") / F.col("total")).cast("double").alias("frequency"))


def stripes_from_pairs(pairs: DataFrame) -> DataFrame:
    """One map per word from neighbour to pair count: ``word, stripe``.

    A stripe holds one entry per distinct neighbour, so it is bounded by the
    vocabulary, whatever the corpus size.
    """
    # Dealt by word first: gathering neighbours before the shuffle would only sort every pair twice.
    return _gathered(pairs.repartition("word"))


def _gathered(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("neighbor", "n"))).alias("stripe"))


def cooccurrence_stripes(lines: DataFrame, rule: Rule = "nonword", line_col: str = "line") -> DataFrame:
    """The co-occurrence matrix as one sparse row (a map) per word, its neighbours in binary order.

    A vocabulary too large to send to all tasks is joined to the pairs, which are then gathered by word.
    """
    numbered, words, bound = numbered_lines(lines, rule, None, line_col)
    parts = expansion_partitions(lines.sparkSession)
    if bound <= BROADCAST_MAX_ROWS:
        return count_stripes(numbered, words, bound, CHUNK_SIZE, parts)
    pairs = with_words(count_pairs(numbered, bound, CHUNK_SIZE, parts), words, x="x_word", y="y_word")
    return stripes_from_pairs(_both_orders(pairs, "x_word", "y_word"))


def pairs_from_stripes(stripes: DataFrame) -> DataFrame:
    """The entries of all stripes, each stripe's in the order of the neighbours: ``word, neighbor, n``."""
    return stripes.select("word", F.inline(F.sort_array(F.map_entries("stripe"))).alias("neighbor", "n"))


def stripe_relative_frequencies(stripes: DataFrame) -> DataFrame:
    """Relative frequencies from stripes: each entry divided by its stripe's sum.

    A stripe holds all of a word's neighbours, so the word's total is a sum within
    the row and no join or shuffle is needed. Columns: ``word, neighbor, frequency``.
    """
    totals = stripes.select("word", "stripe", F.aggregate(
        F.map_values("stripe"), F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("total"))
    entries = totals.select("word", "total", F.explode_outer("stripe").alias("neighbor", "n"))
    return entries.filter(F.col("neighbor").isNotNull()).select(
        "word", "neighbor", (F.col("n") / F.col("total")).cast("double").alias("frequency"))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Sum stripes element-wise per word; a neighbour missing on one side counts 0.

    Whole stripes are dealt out by word, then exploded into entries and summed where they are, so
    merging any number of stripe sets is one shuffle of stripes.
    """
    entries = stripes.repartition("word").select("word", F.explode("stripe").alias("neighbor", "n"))
    summed = entries.groupBy("word", "neighbor").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
    return _gathered(summed)


def stripe_lines(stripes: DataFrame) -> DataFrame:
    """Render stripes as text: ``word<TAB>{neighbor=n, ...}`` ordered by neighbour."""
    from batchlens.functions.columns import render_map

    return stripes.select(F.concat(F.col("word"), F.lit("\t"), render_map("stripe")).alias("line"))


def word_file_frequency(corpus: DataFrame, rule: Rule = "nonword") -> DataFrame:
    """Per token: the number of files holding it and its total occurrences."""
    per_file = tokens(corpus, rule, keep=["path"]).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def top_words_per_file(corpus: DataFrame, k: int = 10, rule: Rule = "nonword") -> DataFrame:
    """The ``k`` most frequent tokens of each file: ``path, rank, word, n``."""
    per_file = tokens(corpus, rule, keep=["path"]).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(per_file, ["path"], "n", ["word"], k, rank_col="rank") \
        .select("path", "rank", "word", "n")


def approx_distinct_words_per_file(corpus: DataFrame, rule: Rule = "nonword") -> DataFrame:
    """Estimate of each file's number of distinct tokens."""
    return tokens(corpus, rule, keep=["path"]).groupBy("path").agg(
        estimated_distinct("word").alias("distinct_words"))


def heavy_hitters(lines: DataFrame, share: float = 0.001, rule: Rule = "nonword",
                  line_col: str = "line") -> DataFrame:
    """Tokens holding at least ``share`` of all token occurrences: ``word, est_n``.

    The counts are stored, so the text is split into tokens once and the total is a sum
    over distinct tokens. The reported counts are exact.
    """
    counts = materialize(word_count(lines, rule, line_col=line_col), purpose="word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Exact decimal threshold, so a count equal to share * total is never lost to rounding.
    threshold = Decimal(str(share)) * total
    return counts.filter(F.col("n") >= F.lit(threshold)).select(
        "word", F.col("n").cast("double").alias("est_n"))



def adjacent_pairs(lines: DataFrame, rule: Rule = "nonword", line_col: str = "line") -> DataFrame:
    """Ordered pairs of tokens that follow one another on a line: ``word, next_word, n``."""
    words = lines.select(tokenize(line_col, rule).alias("words")).filter(F.size("words") > 1)
    following = F.slice(F.col("words"), F.lit(2), F.size("words"))
    pairs = words.select(F.arrays_zip(F.col("words").alias("word"), following.alias("next_word")).alias("pairs"))
    return (pairs.select(F.explode_outer("pairs").alias("pair"))
            .select(F.col("pair.word").alias("word"), F.col("pair.next_word").alias("next_word"))
            .filter(F.col("next_word").isNotNull())
            .groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n")))


def distinct_words(line: Column | str) -> Column:
    """The different runs of ASCII letters, digits and underscore of a line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.array_distinct(F.regexp_extract_all(line, F.lit("[A-Za-z0-9_]+"), 0))


def word_associations(lines: DataFrame, least_lines: int = 5, least_score: float = 10.83,
                      chunk_size: int = CHUNK_SIZE, line_col: str = "line") -> DataFrame:
    """Pairs of words that share lines more often than chance, by Dunning's log-likelihood ratio:
    ``word_a, word_b, lines_a, lines_b, lines_both, score``. A score of 10.83 has a chance of 0.1 %.

    A pair can't share more lines than its rarer word has, so words of fewer than ``least_lines`` lines,
    which are most of a vocabulary, leave the lines before pairs are formed.
    """
    counts = materialize(word_count(lines, distinct_words, line_col=line_col), purpose="word_lines")
    whole = F.lit(float(lines.count()))
    both, words = _unordered_pairs(lines, distinct_words, counts.filter(F.col("n") < least_lines), chunk_size, line_col,
                                   least_lines)
    side = broadcast_if_small(counts)
    pairs = (with_words(both, words, x="word_a", y="word_b")
             .withColumnRenamed("n", "lines_both")
             .join(side.toDF("word_a", "lines_a"), "word_a").join(side.toDF("word_b", "lines_b"), "word_b"))
    a, b, ab = (F.col(c).cast("double") for c in ("lines_a", "lines_b", "lines_both"))

    def cell(k: Column, row: Column, column: Column) -> Column:
        return F.when(k > 0, k * F.log(k * whole / (row * column))).otherwise(0.0)

    score = 2 * (cell(ab, a, b) + cell(a - ab, a, whole - b) + cell(b - ab, whole - a, b)
                 + cell(whole - a - b + ab, whole - a, whole - b))
    return (pairs.filter(ab * whole > a * b).withColumn("score", score).filter(F.col("score") >= least_score)
            .select("word_a", "word_b", "lines_a", "lines_b", "lines_both", "score"))
