-- Every line scored by a full scan; words weigh more the fewer lines have them.
WITH tok AS (SELECT seq, regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS ws FROM line_feed WHERE line IS NOT NULL),
ln AS (SELECT seq, ws, len(ws) AS m FROM tok WHERE len(ws) > 0), total AS (SELECT count(*) AS n_lines, avg(m) AS mean FROM ln),
occ AS (SELECT seq, m, w, count(*) AS f FROM (SELECT seq, m, unnest(ws) AS w FROM ln) GROUP BY ALL), df AS (SELECT w, count(*) AS n FROM occ GROUP BY w),
asked AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[a-z0-9_]+')) AS w FROM (SELECT unnest(['don''t go to', 'CAB_77', 'wa http']) AS search)),
scored AS (SELECT search, seq, round(sum(ln(1 + (n_lines - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * m / mean))), 6) AS score
           FROM asked JOIN occ USING (w) JOIN df USING (w), total GROUP BY search, seq),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, seq) AS rank FROM scored)
SELECT search, rank::INTEGER AS rank, seq, score::DOUBLE AS score FROM ranked WHERE rank <= 10
