"""Word counts over text lines.

Lines are split on the single space character exactly as Java's
``String.split(" ")`` does (see :func:`sluice.functions.parsing.java_space_tokens`):
case, punctuation, tabs and Unicode are part of a word, and the empty string
is a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import java_space_tokens
from sluice.operators.frequent import most_frequent
from sluice.operators.running import running_count
from sluice.operators.scan import block_plan
from sluice.sources.tables import read_table


def tokens(lines: DataFrame, value: str = "value", keep=("seq",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(java_space_tokens(value)).alias("pos", "word"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every text line with its position."""
    return tokens(read_table(spark, root, "text_lines").select("seq", "value"))


def word_count_batch(spark: SparkSession, root: str) -> DataFrame:
    """Final count of every word (partial counts are combined before the shuffle)."""
    t = tokens(read_table(spark, root, "text_lines").select("value"), keep=())
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def most_frequent_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, exact, without a count for every word in memory."""
    words = tokens(read_table(spark, root, "text_lines").select("value"), keep=())
    return most_frequent(words, "word", k)


# Lines per scan block: a line holds a dozen tokens on average, so blocks
# sized on lines stay near a million tokens.
LINES_PER_BLOCK = 1 << 16


def running_word_counts(tok: DataFrame, blocks: tuple[int, int] | None = None) -> DataFrame:
    """Running count of each word in (seq, pos) order."""
    return running_count(tok, ["word"], ["seq", "pos"], out="n", blocks=blocks).select(
        "seq", "pos", "word", "n")


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """The running count of its word at every token, in reading order.

    Scan blocks are sized on the lines' ``seq`` (one pass over one column)
    rather than on the tokens, which would tokenise every line twice.
    """
    lines = read_table(spark, root, "text_lines")
    blocks = block_plan(lines, "seq", rows_per_block=LINES_PER_BLOCK)
    return running_word_counts(tokenize_lines(spark, root), blocks)


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

# Java's split on " ": an empty line is one empty token, trailing empty
# tokens are dropped, so an all-space line has none.
TOKENS_SQL = """
  SELECT seq, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS word
  FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS parts
        FROM text_lines)
"""

TOKENIZE_LINES_SQL = f"SELECT seq, pos, word FROM ({TOKENS_SQL})"

WORD_COUNT_BATCH_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS UNBOUNDED PRECEDING) AS n
FROM ({TOKENS_SQL})
"""

MOST_FREQUENT_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM ({WORD_COUNT_BATCH_SQL})
ORDER BY rank LIMIT 100
"""
