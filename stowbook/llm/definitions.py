"""Reference DuckDB SQL that defines the expected output of the exact search and URL filter jobs."""

from __future__ import annotations

from stowbook.llm.jobs import URL_RULES
from stowbook.llm.url_filter import DEFAULT_VOCABULARY

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = rf"""
WITH rules (verdict, host, path) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}
), vocabulary (term, weight) AS (
    VALUES {", ".join(f"('{term}', NULL)" for term in sorted(DEFAULT_VOCABULARY.strict))},
           {", ".join(map(str, DEFAULT_VOCABULARY.soft.items()))}
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(coalesce(try(url_decode(url)), url, '')), '\pL+') AS words
    FROM pages
)
SELECT page_id, p.host, p.path, best.rule,
       coalesce(best.verdict, if(found.is_rejected, 'block', 'allow')) AS verdict, found.terms
FROM parts p
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) best ON true
LEFT JOIN LATERAL (
    SELECT coalesce(string_agg(term, ' ' ORDER BY term), '') AS terms,
           count(*) > count(weight)
           OR (count(weight) > 1 AND sum(weight) >= {DEFAULT_VOCABULARY.soft_limit}) AS is_rejected
    FROM vocabulary
    WHERE list_contains(p.words, term)
) found ON true
"""
