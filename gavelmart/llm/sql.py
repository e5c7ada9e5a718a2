"""DuckDB SQL reference queries for independently validating the Spark corpus jobs.

The other operators involve hashing, sampling or training, so they are tested against plain Python
reference implementations instead.
"""

_WORD = r"'[^\x20\x09-\x0D]+'"

_TRIGRAMS_SQL = """
SELECT doc_id, start, array_to_string(words[start:start + 2], ' ') AS triple
FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM split)
"""

QUALITY_RULES = f"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, {_WORD}) AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD}))
               AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (
        SELECT doc_id, unnest([start, start + 1, start + 2]) AS word
        FROM (FROM ({_TRIGRAMS_SQL}) QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
    )
    GROUP BY doc_id
), checked AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(
               ',',
               if(n_words < 50, 'too_short', NULL),
               if(100 * n_repeat_words > 50 * n_words, 'repetitive', NULL),
               if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
               if(100 * n_dup_lines > 30 * len(lines), 'dup_lines', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL)
           ) AS failed_rules
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS docs, count_if(failed_rules <> '') AS failures
    FROM checked WHERE host IS NOT NULL GROUP BY host
), shrunk AS (
    SELECT host, avg(failures / docs) OVER () AS mean, avg(1 / docs) OVER () AS by_chance,
           var_samp(failures / docs) OVER () - mean * (1 - mean) * by_chance AS excess,
           if(excess > 0, mean * (1 - mean) * (1 - by_chance) / excess - 1, 1000) AS fitted,
           least(greatest(fitted, 2), 1000) AS strength,
           (failures + mean * strength) / (docs + strength) AS host_failure_rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected,
       failed_rules
FROM checked LEFT JOIN shrunk USING (host)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        {_WORD}
    ) AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT doc_id, triple AS shingle FROM ({_TRIGRAMS_SQL})
        UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) IN (1, 2)
    )
), links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, neighbour FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
"""
