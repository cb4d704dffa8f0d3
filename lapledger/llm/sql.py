"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from lapledger.llm.quality_rules import STOP_WORDS

_STOP_WORDS_SQL = ", ".join(f"'{word}'" for word in sorted(STOP_WORDS))

CHAT_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations),
sized AS (
    SELECT *, if(role = 'assistant', text, '') AS learnt,
           length(replace(replace(replace(role || ': ' || text, '\', '\\'), '##', '\#\#'),
                          '</turn>', '<\/turn>')) + length('### </turn>') + 1 AS chars
    FROM turns)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text))
           AS turns_sha256,
       sum(length(learnt))::BIGINT AS loss_chars,
       sha256(string_agg(learnt, '' ORDER BY turn, role, text)) AS loss_sha256,
       sum(chars)::BIGINT AS formatted_chars, false AS rewrites_history
FROM sized GROUP BY conv_id
"""

LINE_DUPLICATES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward
               AS phrase
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, (VALUES (0), (1), (2)) AS steps(step) GROUP BY doc_id),
totals AS (
    SELECT doc_id, sum(length(word)) AS chars,
           count(*) FILTER (lower(word) IN ({_STOP_WORDS_SQL})) AS stop_words
    FROM words GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           [name FOR name IN [
               if(n_words < 50, 'length', NULL),
               if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
               if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(100 * stop_words < 3 * n_words, 'stop_words', NULL),
               if(10 * n_dup_lines > 4 * len(lines), 'repeated_lines', NULL),
               if(n_words < 3 * len(lines), 'line_length', NULL)
           ] IF name IS NOT NULL] AS broken_rules
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN totals USING (doc_id))
SELECT * EXCLUDE (broken_rules), len(broken_rules) = 0 AS kept, broken_rules FROM counts
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)])
                           AS words
          FROM pieces, (VALUES (1), (2), (3)) AS sizes(size))
    GROUP BY ALL),
candidates AS (FROM counts WHERE len(words) > 1 AND f >= 10),
scored AS (
    SELECT c.lang, c.words, array_to_string(c.words, ' ') AS phrase, c.f AS a, l.f AS l, r.f AS r,
           (1000000::HUGEINT * c.f * c.f // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:cut]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1),
around AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS part, f FROM candidates WHERE len(words) = 3),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (FROM around WHERE around.lang = scored.lang AND part = words AND 2 * f >= a)
QUALIFY rank <= 2000
"""
