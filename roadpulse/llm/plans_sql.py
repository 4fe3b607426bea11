"""DuckDB SQL reference implementations of the corpus queries, used to compute expected results in tests."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), passage AS (
    SELECT doc_id, place, n_words,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
            AS wording
    FROM word
), repeated AS (
    SELECT doc_id, place FROM passage WHERE place + 20 <= n_words
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM word ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH split AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), item AS (
    SELECT item_id, words, least(len(words), 13) AS width
    FROM (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), item_window AS (
    SELECT item_id, width,
        unnest(list_transform(range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')))
            AS wording
    FROM item
), text_window AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest(list_transform(range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')))
            AS wording
    FROM split, (SELECT DISTINCT width FROM item) AS widths
), hit AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM text_window JOIN item_window USING (wording)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), address AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM address LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingle AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 2, 1)), lambda i: array_to_string(words[i + 1:i + 3], ' ')))
            AS wording
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingle
), link AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (wording) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, link.other_id FROM reach JOIN link ON link.doc_id = reach.reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) AS sizes USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH component AS (
    SELECT vec_id, unnest(range(len(embedding))) AS axis,
        unnest(list_transform(embedding, lambda x: floor(1024 * x::DOUBLE))) AS value
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.value * v.value)::BIGINT AS score
    FROM component q JOIN component v USING (axis) WHERE q.vec_id % 100 = 0 AND q.vec_id != v.vec_id
    GROUP BY q.vec_id, v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
