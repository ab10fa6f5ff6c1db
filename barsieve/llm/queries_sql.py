"""DuckDB reference SQL for the corpus queries, or for their model-independent columns."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

TURN_HASHES_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256,
       length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents
"""

# The ``folds`` table marks which documents are held out.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, translate(unnest({_WORDS_SQL} || ['']), {_ASCII_LOWERCASE_ARGS}) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c + 0.1) + 0.1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

MATCHING_URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWERCASE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

FILTER_STEPS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, {_WORDS_SQL} AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS is_toxic, concat(
               if(len(words) < 200, 'A', ''),
               if(100 * list_unique(words) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step,
           filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) t(step)
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
    SELECT *, contains(fails, letter) AS failing,
           translate(fails, left(filter_order, step - 1), '') = fails AS arrives
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (arrives AND NOT failing) AS kept,
           count(*) FILTER (arrives AND failing) AS removed,
           count(*) FILTER (failing AND NOT arrives) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (arrives AND failing AND good) AS good_lost,
           count(*) FILTER (arrives AND failing AND is_toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE letter, letter AS "filter",
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
"""
