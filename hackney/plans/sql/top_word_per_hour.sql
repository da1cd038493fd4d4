-- The most frequent word of each arrival hour; ties go to the greatest word.
-- Full case mapping lower-cases U+0130 to "i" and a combining dot, which splits the word.
WITH h AS (SELECT to_timestamp((epoch_us(received_at) // 3600000000 + 1) * 3600) AS window_end, word, count(*)::BIGINT AS word_count
           FROM (SELECT received_at, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM line_feed) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY word_count DESC, word DESC) AS rn FROM h)
SELECT window_end, word, word_count FROM r WHERE rn = 1
