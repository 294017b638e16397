"""Unoptimized DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from reelreport.llm.shrinkage import MAX_STRENGTH, MIN_STRENGTH
from reelreport.llm.words import WORD_PATTERN

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _tokenize_sql(text_expr: str = "text") -> str:
    return f"""
        SELECT doc_id, text, source, regexp_extract_all(coalesce({text_expr}, ''), '{WORD_PATTERN}') AS words
        FROM documents
    """


def _ngrams_sql(length: int) -> str:
    """Build SQL for the n-gram at each position. ``complete`` is false if the text ends first."""
    return f"""
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase,
            count(*) OVER ahead = {length} AS complete
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
        )
    """


def _repeated_positions_sql(length: int, partition_by: str) -> str:
    """Build SQL for the word positions covered by n-grams that repeat within a partition."""
    return f"""
        SELECT DISTINCT doc_id, place + unnest(range({length})) AS place
        FROM (
            FROM ({_ngrams_sql(length)}) WHERE complete
            QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1
        )
    """


_WORD_POSITIONS_SQL = "SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split"

WORDS_OUTSIDE_REPEATED_PASSAGES = f"""
    WITH split AS ({_tokenize_sql()}), placed AS ({_WORD_POSITIONS_SQL}),
    kept AS (FROM placed ANTI JOIN ({_repeated_positions_sql(35, "phrase")}) USING (doc_id, place))
    SELECT doc_id, n_words, n_words - count(word) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
    GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE split AS ({_tokenize_sql(_LOWERCASE_TEXT_SQL)}), placed AS ({_WORD_POSITIONS_SQL}),
    members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, phrase FROM ({_ngrams_sql(5)}) WHERE complete OR place = 0)
    ),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS partner
        FROM members AS a JOIN members AS b USING (phrase)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id) GROUP BY ALL
"""

RULE_AND_HOST_VERDICTS = f"""
    WITH split AS ({_tokenize_sql()}), placed AS ({_WORD_POSITIONS_SQL}),
    repeats AS (
        SELECT doc_id, count(*) AS covered
        FROM ({_repeated_positions_sql(3, "doc_id, phrase")}) GROUP BY doc_id
    ),
    figures AS (
        SELECT doc_id, source, len(words) AS n_words,
            length(array_to_string(words, '')) AS word_chars,
            len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(covered, 0) AS n_repeat_words,
            n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
        FROM (
            SELECT *, [
                line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '{WORD_PATTERN}')
            ] AS lines
            FROM split
        ) LEFT JOIN repeats USING (doc_id)
    ),
    hosts AS (
        SELECT source AS host, count(*) AS n, avg(base_failed::INT) AS rate,
            (SELECT avg(base_failed::INT) FROM figures) AS mean
        FROM figures GROUP BY source
    ),
    moments AS (
        SELECT sum(n * rate * (1 - rate)) / nullif(sum(n - 1), 0) AS noise,
            (sum(n * (rate - mean) ^ 2) - (count(*) - 1) * noise)
                / nullif(sum(n) - sum(n * n) / sum(n), 0) AS spread
        FROM hosts
    ),
    shrunk AS (
        SELECT host, (n * rate + strength * mean) / (n + strength) AS host_failure_rate
        FROM (
            SELECT *, (
                SELECT if(
                    spread > 0,
                    least(greatest(noise / spread, {MIN_STRENGTH}), {MAX_STRENGTH}),
                    {MAX_STRENGTH}
                ) FROM moments
            ) AS strength
            FROM hosts
        )
    )
    SELECT figures.* EXCLUDE (source), NOT base_failed AND host_failure_rate <= 0.5 AS kept,
        host_failure_rate
    FROM figures JOIN shrunk ON source IS NOT DISTINCT FROM host
"""
