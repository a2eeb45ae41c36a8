, desires AS (SELECT row_number() OVER () AS id, desire_category IS NULL AS unthemed, replace(lc, '’', '''') AS t FROM fct_reviews WHERE desire_flag),
tokens AS (SELECT id, unthemed, unnest(regexp_extract_all(t, '[\p{L}\p{M}\p{Nd}'']+|[^\p{L}\p{M}\p{Nd}'']+')) AS token,
                  generate_subscripts(regexp_extract_all(t, '[\p{L}\p{M}\p{Nd}'']+|[^\p{L}\p{M}\p{Nd}'']+'), 1) AS pos FROM desires),
-- Words and the gaps between them alternate.
near AS (SELECT id, unthemed, token AS a, lead(token, 1) OVER w AS g1, lead(token, 2) OVER w AS b, lead(token, 3) OVER w AS g2, lead(token, 4) OVER w AS c
         FROM tokens WINDOW w AS (PARTITION BY id ORDER BY pos)),
words AS (SELECT *, regexp_full_match(g1, '[\s\p{Z}\x0B\x{85}]+') AS joined1, regexp_full_match(g2, '[\s\p{Z}\x0B\x{85}]+') AS joined2
          FROM near WHERE regexp_matches(a, '^[\p{L}\p{M}\p{Nd}'']')),
held AS (SELECT DISTINCT id, unthemed, a || ' ' || b AS phrase FROM words WHERE joined1 AND b IS NOT NULL
         UNION SELECT id, unthemed, a || ' ' || b || ' ' || c FROM words WHERE joined1 AND joined2 AND c IS NOT NULL),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE unthemed) AS u FROM desires),
counted AS (SELECT phrase, count(*) FILTER (WHERE unthemed) AS unthemed_reviews, count(*) AS all_reviews FROM held GROUP BY phrase)
SELECT phrase, unthemed_reviews, all_reviews, (unthemed_reviews * n - all_reviews * u) / n AS excess,
       row_number() OVER (ORDER BY unthemed_reviews * n - all_reviews * u DESC, phrase) AS rank
FROM counted, totals WHERE unthemed_reviews >= 5 AND unthemed_reviews * n > all_reviews * u
