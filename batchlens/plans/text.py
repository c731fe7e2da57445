r"""Corpus jobs: word counts under three tokenizers, stop-word exclusion,
co-occurrence pairs, stripes and relative frequencies, and per-file vocabularies.

Input is the ``corpus_lines`` table (``line_id, path, byte_offset, line``) and the
``stop_list`` table (``line``), or plain text files read line by line
(``batchlens.sources.read_lines`` and ``read_word_list``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import search_index
from batchlens.operators import text as ops
from batchlens.plans.common import output_dir, store, tables
from batchlens.sources.sinks import write_lines, write_tsv
from batchlens.sources.tables import materialize
from batchlens.sources.text import read_lines, read_word_list

# Number of output files ("reducers") of the word-count jobs. None keeps the
# partitioning of the stored counts (no extra shuffle); every word is one row and so
# lies in exactly one file either way.
REDUCERS: int | None = None
# Number of files of the partitioned pair layout.
PAIR_FILES = 4


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir).corpus()


def _stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stop_words(tables(spark, data_dir).stop_list())


def _counts_report(counts: DataFrame, out_dir: str, reducers: int | None) -> DataFrame:
    """Store a result by word and write it as tab-separated text, in ``reducers`` files
    when given (each word in one file)."""
    def writer(df, path):
        write_tsv(df, path, num_files=reducers, key=["word"])
    return store(counts, out_dir, writer=writer)


def _pairs_report(pairs: DataFrame, out_dir: str, reducers: int | None) -> DataFrame:
    """Write pairs of words as tab-separated text, in ``reducers`` files when given (each word in one file), and
    return them as they are read from there. Pairs take far more space than their corpus, so they are stored once."""
    path = f"{out_dir}/report"
    write_tsv(pairs, path, num_files=reducers, key=["word"])
    # Words of the pair jobs hold no tabs and no line breaks.
    fields = F.split("line", "\t")
    return read_lines(pairs.sparkSession, path).select(
        *[fields[i].cast(field.dataType).alias(field.name) for i, field in enumerate(pairs.schema)])


def word_count_job(lines: DataFrame, rule: str, out_dir: str, reducers: int | None = REDUCERS,
                   stop: DataFrame | None = None) -> DataFrame:
    """Count tokens under ``rule`` (minus ``stop`` words) and store them as text."""
    return _counts_report(ops.word_count(lines, rule, exclude=stop), out_dir, reducers)


def word_count_from_files(spark: SparkSession, paths, rule: str, out_dir: str,
                          reducers: int | None = REDUCERS, stop_paths=None) -> DataFrame:
    """The word-count job over text files, with an optional stop-word file."""
    stop = read_word_list(spark, stop_paths) if stop_paths else None
    return word_count_job(read_lines(spark, paths), rule, output_dir(spark, out_dir, "word_count"), reducers, stop)


def word_count_whitespace(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          reducers: int | None = REDUCERS) -> DataFrame:
    """Whitespace-separated token counts, the empty token included."""
    return word_count_job(_corpus(spark, data_dir), "whitespace",
                          output_dir(spark, out_dir, "word_count_whitespace"), reducers)


def word_count_delimiters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          reducers: int | None = REDUCERS) -> DataFrame:
    """Counts of non-empty tokens split on space, tab, LF, CR and FF."""
    return word_count_job(_corpus(spark, data_dir), "delimiters",
                          output_dir(spark, out_dir, "word_count_delimiters"), reducers)


def word_count_nonword(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       reducers: int | None = REDUCERS) -> DataFrame:
    """Counts of ASCII word tokens (letters, digits, underscore)."""
    return word_count_job(_corpus(spark, data_dir), "nonword",
                          output_dir(spark, out_dir, "word_count_nonword"), reducers)


def word_count_excluding_stopwords(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   reducers: int | None = REDUCERS) -> DataFrame:
    """Word token counts without stop words; the stop list is a side input."""
    return word_count_job(_corpus(spark, data_dir), "nonword",
                          output_dir(spark, out_dir, "word_count_excluding"), reducers,
                          stop=_stop(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          reducers: int | None = REDUCERS) -> DataFrame:
    """Lower-cased, punctuation-stripped whitespace tokens without stop words."""
    return word_count_job(_corpus(spark, data_dir), "normalized",
                          output_dir(spark, out_dir, "word_count_normalized"), reducers,
                          stop=_stop(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list as a set of trimmed, distinct words: the side input of the
    stop-word jobs."""
    return _stop(spark, data_dir)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token: line id, position and token."""
    return ops.tokenize_lines(_corpus(spark, data_dir))


def cooccurrence_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       reducers: int | None = REDUCERS) -> DataFrame:
    """Pair counts of different words on one line, stored as
    ``word<TAB>neighbor<TAB>n`` text."""
    return _pairs_report(ops.cooccurrence_pairs(_corpus(spark, data_dir)),
                         output_dir(spark, out_dir, "pairs"), reducers)


def cooccurrence_excluding_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts after removing stop words from every line."""
    return ops.cooccurrence_pairs(_corpus(spark, data_dir), stop=_stop(spark, data_dir))


def cooccurrence_stripes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         reducers: int | None = REDUCERS) -> DataFrame:
    """One neighbour-count map per word, stored as ``word<TAB>{neighbor=n, ...}``."""
    base = output_dir(spark, out_dir, "stripes")
    stripes = materialize(ops.cooccurrence_stripes(_corpus(spark, data_dir)), f"{base}/_result")
    placed = stripes.repartition(reducers, "word") if reducers else stripes
    write_lines(ops.stripe_lines(placed), f"{base}/report")
    return stripes


def write_stripes_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rendered stripe lines, written as headerless unquoted text and read from there."""
    path = f"{output_dir(spark, out_dir, 'stripe_lines')}/report"
    write_lines(ops.stripe_lines(ops.cooccurrence_stripes(_corpus(spark, data_dir))), path)
    return read_lines(spark, path)


def relative_frequencies(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         reducers: int | None = REDUCERS) -> DataFrame:
    """Share of each word's co-occurrences per neighbour, stored as text."""
    return _pairs_report(ops.relative_frequencies(_corpus(spark, data_dir)),
                         output_dir(spark, out_dir, "relfreq"), reducers)


def stripe_relative_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequencies computed from the stripes (one map per word) rather than
    from pairs and joined totals."""
    return ops.stripe_relative_frequencies(ops.cooccurrence_stripes(_corpus(spark, data_dir)))


def top_neighbors_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most likely neighbours of each word."""
    return ops.top_neighbors(_corpus(spark, data_dir), 5)


def partition_sorted_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           files: int = PAIR_FILES) -> DataFrame:
    """Pair counts laid out in ``files`` files by a hash of the word, each file
    sorted by word and neighbour; returns the pairs."""
    base = output_dir(spark, out_dir, "pair_layout")
    # A stripe holds a word's pairs in order, so only stripes are dealt out and sorted.
    stripes = materialize(ops.cooccurrence_stripes(_corpus(spark, data_dir)), f"{base}/_result")
    laid = ops.pairs_from_stripes(stripes.repartition(files, "word").sortWithinPartitions("word"))
    write_tsv(laid, f"{base}/report")
    return ops.pairs_from_stripes(stripes)


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: files holding it and total occurrences."""
    return ops.word_file_frequency(_corpus(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens of each file."""
    return ops.top_words_per_file(_corpus(spark, data_dir), 10)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens taking at least 0.1% of all token occurrences, with their counts."""
    return ops.heavy_hitters(_corpus(spark, data_dir), 0.001)


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens per file."""
    return ops.approx_distinct_words_per_file(_corpus(spark, data_dir))


# ---------------------------------------------------------------- results stated in SQL
# The same results in plain SQL over ``corpus_lines`` and ``stop_list`` (DuckDB
# dialect). Tokens are produced the way a regular-expression split does it: split
# on runs of separators, then drop the trailing empty strings, except that an empty
# line gives one empty token. This is independent of the library's tokenizers,
# which extract runs of token characters instead.

def _split_tokens(separators: str, keep_leading: bool = True) -> str:
    parts = f"string_split_regex(line, '[{separators}]+')"
    last = f"list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END))"
    trimmed = f"list_slice({parts}, 1, coalesce({last}, 0))"
    if not keep_leading:
        return f"list_filter({parts}, lambda x: x <> '')"
    return f"CASE WHEN line = '' THEN [''] ELSE {trimmed} END"


NONWORD_TOKENS_SQL = _split_tokens("^A-Za-z0-9_")
WHITESPACE_TOKENS_SQL = _split_tokens(r" \t\n\x0B\f\r")
DELIMITER_TOKENS_SQL = _split_tokens(r" \t\n\r\f", keep_leading=False)

STOP_WORDS_SQL = (r"SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') "
                  "AS word FROM stop_list")


def _count_sql(tokens_sql: str) -> str:
    return f"SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql}) AS word FROM corpus_lines) GROUP BY word"


WORD_COUNT_WHITESPACE_SQL = _count_sql(WHITESPACE_TOKENS_SQL)
WORD_COUNT_DELIMITERS_SQL = _count_sql(DELIMITER_TOKENS_SQL)
WORD_COUNT_NONWORD_SQL = _count_sql(NONWORD_TOKENS_SQL)
WORD_COUNT_EXCLUDING_STOPWORDS_SQL = (f"SELECT * FROM ({WORD_COUNT_NONWORD_SQL}) "
                                      f"WHERE word NOT IN ({STOP_WORDS_SQL})")
WORD_COUNT_NORMALIZED_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT regexp_replace(lower(t), '[(),;.:"''“”—’]', '', 'g') AS word
  FROM (SELECT unnest({WHITESPACE_TOKENS_SQL}) AS t FROM corpus_lines))
WHERE word NOT IN ({STOP_WORDS_SQL})
GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INT) AS pos, unnest(t) AS word
FROM (SELECT line_id, {NONWORD_TOKENS_SQL} AS t FROM corpus_lines)
"""

# Pairs by their definition: every two positions of a line whose tokens differ.
_POSITIONS = f"(SELECT line_id, unnest({NONWORD_TOKENS_SQL}) AS word FROM corpus_lines)"
COOCCURRENCE_PAIRS_SQL = f"""
SELECT a.word, b.word AS neighbor, count(*) AS n
FROM {_POSITIONS} a JOIN {_POSITIONS} b ON a.line_id = b.line_id AND a.word <> b.word
GROUP BY a.word, b.word
"""
PARTITION_SORTED_PAIRS_SQL = COOCCURRENCE_PAIRS_SQL
_KEPT = (f"(SELECT * FROM {_POSITIONS} WHERE word NOT IN ({STOP_WORDS_SQL}))")
COOCCURRENCE_EXCLUDING_STOPWORDS_SQL = f"""
SELECT a.word, b.word AS neighbor, count(*) AS n
FROM {_KEPT} a JOIN {_KEPT} b ON a.line_id = b.line_id AND a.word <> b.word
GROUP BY a.word, b.word
"""
RELATIVE_FREQUENCIES_SQL = f"""
SELECT word, neighbor, n::DOUBLE / sum(n) OVER (PARTITION BY word) AS frequency
FROM ({COOCCURRENCE_PAIRS_SQL})
"""
STRIPE_RELATIVE_FREQUENCIES_SQL = RELATIVE_FREQUENCIES_SQL
TOP_NEIGHBORS_PER_WORD_SQL = f"""
SELECT word, CAST(rank AS INT) AS rank, neighbor, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY frequency DESC, neighbor) AS rank
  FROM ({RELATIVE_FREQUENCIES_SQL}))
WHERE rank <= 5
"""
COOCCURRENCE_STRIPES_SQL = f"""
SELECT word, map_from_entries(list(struct_pack(k := neighbor, v := n))) AS stripe
FROM ({COOCCURRENCE_PAIRS_SQL}) GROUP BY word
"""
WRITE_STRIPES_TSV_SQL = f"""
SELECT word || chr(9) || '{{' || string_agg(neighbor || '=' || CAST(n AS VARCHAR), ', '
       ORDER BY neighbor) || '}}' AS line
FROM ({COOCCURRENCE_PAIRS_SQL}) GROUP BY word
"""
WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS files, count(*) AS n
FROM (SELECT path, unnest({NONWORD_TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY word
"""
TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, CAST(rank AS INT) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY n DESC, word) AS rank
  FROM (SELECT path, word, count(*) AS n
        FROM (SELECT path, unnest({NONWORD_TOKENS_SQL}) AS word FROM corpus_lines)
        GROUP BY path, word))
WHERE rank <= 10
"""
APPROX_TOP_WORDS_SQL = f"""
SELECT word, CAST(n AS DOUBLE) AS est_n FROM ({WORD_COUNT_NONWORD_SQL})
WHERE n >= 0.001 * (SELECT sum(n) FROM ({WORD_COUNT_NONWORD_SQL}))
"""


def adjacent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each token directly follows another on a line."""
    return ops.adjacent_pairs(_corpus(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corpus's inverted index, stored for lookup by word: ``word, path, n, offsets``."""
    base = output_dir(spark, out_dir, "inverted_index")
    search_index.write_index(search_index.postings(_corpus(spark, data_dir)), base)
    return search_index.read_index(spark, base)


INVERTED_INDEX_SQL = """
SELECT word, path, count(*) AS n, list_sort(list(DISTINCT byte_offset)) AS offsets
FROM (SELECT path, byte_offset, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM corpus_lines)
GROUP BY word, path
"""


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that share lines far more often than chance."""
    return ops.word_associations(_corpus(spark, data_dir))


def cooccurrence_job(lines: DataFrame, out_dir: str, files: int = PAIR_FILES) -> DataFrame:
    """Build the co-occurrence matrix once and store it as ``pairs``, ``stripes`` and ``frequencies``, each in up
    to ``files`` text files with all rows of a word in one; returns ``word, neighbor, n, frequency``."""
    pairs = materialize(ops.cooccurrence_pairs(lines), f"{out_dir}/_pairs")
    matrix = materialize(pairs.join(ops.word_totals(lines), "word").select(
        "word", "neighbor", "n", (pairs["n"] / F.col("total")).alias("frequency")), f"{out_dir}/_result")
    write_tsv(matrix.select("word", "neighbor", "n"), f"{out_dir}/pairs", num_files=files, key=["word"])
    write_tsv(matrix.select("word", "neighbor", "frequency"), f"{out_dir}/frequencies", num_files=files, key=["word"])
    stripes = ops.stripes_from_pairs(matrix.select("word", "neighbor", "n").repartition(files, "word"))
    write_lines(ops.stripe_lines(stripes), f"{out_dir}/stripes")
    return matrix


def cooccurrence_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = PAIR_FILES) -> DataFrame:
    """The co-occurrence matrix of the corpus table in three stored forms."""
    return cooccurrence_job(_corpus(spark, data_dir), output_dir(spark, out_dir, "cooccurrence"), files)


def cooccurrence_from_files(spark: SparkSession, paths, out_dir: str, files: int = PAIR_FILES) -> DataFrame:
    """The co-occurrence matrix of text files in three stored forms."""
    return cooccurrence_job(read_lines(spark, paths), output_dir(spark, out_dir, "cooccurrence"), files)


COOCCURRENCE_REPORT_SQL = f"""
SELECT word, neighbor, n, n / sum(n) OVER (PARTITION BY word) AS frequency FROM ({COOCCURRENCE_PAIRS_SQL})
"""
WORD_ASSOCIATIONS_SQL = """
WITH w AS (SELECT DISTINCT line_id, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM corpus_lines),
     c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
     p AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS both_n FROM w a JOIN w b ON a.line_id = b.line_id AND a.word < b.word
           GROUP BY ALL HAVING count(*) >= 5),
     t AS (SELECT word_a, word_b, x.n AS lines_a, y.n AS lines_b, both_n AS lines_both, total,
                  [[both_n, x.n, y.n], [x.n - both_n, x.n, total - y.n], [y.n - both_n, total - x.n, y.n],
                   [total - x.n - y.n + both_n, total - x.n, total - y.n]] AS cells
           FROM p JOIN c x ON x.word = word_a JOIN c y ON y.word = word_b, (SELECT count(*) AS total FROM corpus_lines))
SELECT word_a, word_b, lines_a, lines_b, lines_both, score
FROM (SELECT *, 2 * list_sum(list_transform(cells, lambda k: CASE WHEN k[1] > 0
             THEN k[1] * ln(k[1] * total / (k[2]::DOUBLE * k[3])) ELSE 0 END)) AS score FROM t)
WHERE lines_both * total > lines_a * lines_b AND score >= 10.83
"""
