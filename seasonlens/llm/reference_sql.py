"""DuckDB SQL for results of this package that SQL can state, over views named like the tables."""

DOCUMENT_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda x: x <> '') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM worded GROUP BY lang
), occurrences AS (
    SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS first FROM worded, range(1, 6) AS sizes (size) WHERE len(words) >= size
), counts AS (
    SELECT lang, words[first : first + size - 1] AS phrase, count(*) AS a FROM occurrences GROUP BY ALL HAVING count(*) >= 100
), longer AS (
    SELECT lang, a, phrase, unnest(range(1, len(phrase))) AS k FROM counts WHERE len(phrase) > 1
), cuts AS (
    SELECT c.lang, c.phrase, c.a, c.k, l.a AS l, r.a AS r, n, (1000::hugeint * c.a * n) // (l.a::hugeint * r.a) AS score
    FROM longer c
    JOIN counts l ON l.lang = c.lang AND l.phrase = c.phrase[1 : c.k]
    JOIN counts r ON r.lang = c.lang AND r.phrase = c.phrase[c.k + 1 :]
    JOIN totals t ON t.lang = c.lang
), lowest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT DISTINCT o.lang, o.phrase[i : i + size - 1] AS phrase, o.a
    FROM counts o, range(2, 5) AS sizes (size), range(1, 5) AS firsts (i)
    WHERE len(o.phrase) > size AND i + size - 1 <= len(o.phrase)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')) AS rank,
    array_to_string(phrase, ' ') AS phrase, a, l, r, n::bigint AS n, score::bigint AS score
FROM lowest ANTI JOIN inner_phrases USING (lang, phrase, a)
QUALIFY rank <= 2000
"""
