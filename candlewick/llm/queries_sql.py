"""DuckDB reference SQL for ``queries``, limited to the output columns that SQL can express."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


def _url_part(group: int) -> str:
    return f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"


NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS whole
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asker.vec_id AS query_id, other.vec_id,
           list_inner_product(asker.whole, other.whole)::BIGINT AS score
    FROM vectors AS asker JOIN vectors AS other ON asker.vec_id <> other.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT row_number() OVER () AS number, page_id,
           {_ascii_lower(_url_part(1))} AS host, {_url_part(2)} AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY 1 = row_number() OVER (PARTITION BY number ORDER BY length(rule_host || rule_path) DESC)"""

QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeats) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

LICENSE_MENTIONS = rf"""
WITH names(label, phrase) AS (
    VALUES ('gpl', 'gnu general public license '), ('apache', 'apache license '),
           ('cc-by', 'cc by '), ('mit', 'mit license ')
), split AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("coalesce(text, '')")},
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place - 1 AS place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), mentions AS (
    SELECT doc_id, place, label FROM places JOIN names ON starts_with(ahead, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY ALL"""
