-- One row per token occurrence with its 1-based position in the line.
-- Full case mapping lower-cases U+0130 to "i" and a combining dot, which splits the word.
WITH t AS (SELECT seq, regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS ws FROM line_feed WHERE line IS NOT NULL)
SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS position, unnest(ws) AS word FROM t
