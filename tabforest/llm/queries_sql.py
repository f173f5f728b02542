"""Brute-force DuckDB SQL reference versions of some queries in :mod:`tabforest.llm.queries`."""

from tabforest.llm.queries import URL_RULES

_LETTERS = "abcdefghijklmnopqrstuvwxyz"

URL_VERDICTS = f"""
    WITH rules(ending, beginning, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    parts AS (
        SELECT row_number() OVER () AS row_no, page_id,
               regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS found,
               translate(found['host'], '{_LETTERS.upper()}', '{_LETTERS}') AS host,
               found['path'] AS path
        FROM pages)
    SELECT page_id, host, path, ending || beginning AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules
      ON ends_with('.' || host, '.' || ending) AND starts_with(path, beginning)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""

HAMMING_NEIGHBORS = """
    WITH codes AS (
        SELECT DISTINCT vec_id,
               list_filter(
                   range(1, len(embedding) + 1),
                   lambda place: embedding[place] > 0 AND NOT isnan(embedding[place])) AS set_bits
        FROM embeddings WHERE vec_id IS NOT NULL AND embedding IS NOT NULL),
    distances AS (
        SELECT query.vec_id AS query_id, other.vec_id AS neighbor_id,
               (len(query.set_bits) + len(other.set_bits)
                - 2 * len(list_intersect(query.set_bits, other.set_bits)))::INT AS distance
        FROM codes AS query, codes AS other WHERE query.vec_id % 100 = 0)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
           neighbor_id, distance
    FROM distances QUALIFY rank <= 10"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE
    texts AS MATERIALIZED (
        SELECT coalesce(text, '') AS body, count(*) AS copies, min(doc_id) AS first_id,
               regexp_extract_all(lower(body), '[^ \t-\r]+') AS words
        FROM documents GROUP BY body),
    shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY first_id) AS size
        FROM (SELECT DISTINCT first_id, copies, unnest(list_transform(
                  range(1, greatest(len(words) - 3, 2)), lambda no: words[no:no + 4])) AS run
              FROM texts WHERE len(words) > 0)),
    links AS MATERIALIZED (
        SELECT a.first_id, b.first_id AS other_id, b.copies AS other_copies
        FROM shingles AS a JOIN shingles AS b ON a.run = b.run AND a.first_id != b.first_id
        GROUP BY a.first_id, b.first_id, b.copies, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
    reached AS (
        SELECT first_id, first_id AS member FROM texts
        UNION
        SELECT reached.first_id, other_id FROM reached JOIN links ON links.first_id = member)
    SELECT doc_id,
           (SELECT min(member) FROM reached WHERE first_id = texts.first_id) AS class_id,
           copies - 1 + (SELECT coalesce(sum(other_copies), 0)::BIGINT
                         FROM links WHERE first_id = texts.first_id) AS n_links,
           copies - 1 AS n_copies
    FROM documents JOIN texts ON coalesce(text, '') = body"""
