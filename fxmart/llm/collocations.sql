-- Per language, the phrases of two or three words that occur together more than apart.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), lists AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda x: x <> '') AS w FROM pieces
), grams AS (
    SELECT lang, 1 AS size, unnest(w) AS phrase FROM lists
    UNION ALL
    SELECT lang, 2, unnest(list_transform(list_zip(w[:-2], w[2:]), lambda x: x[1] || ' ' || x[2])) FROM lists WHERE len(w) > 1
    UNION ALL
    SELECT lang, 3, unnest(list_transform(list_zip(w[:-3], w[2:-2], w[3:]), lambda x: x[1] || ' ' || x[2] || ' ' || x[3])) FROM lists WHERE len(w) > 2
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM grams GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), phrases AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 10
), cuts AS (
    SELECT p.lang, p.phrase, p.a, k, x.f AS l, y.f AS r,
        ((1000000::HUGEINT * p.a * p.a) // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM phrases AS p CROSS JOIN (VALUES (1), (2)) AS cut(k)
    JOIN counts AS x ON x.lang = p.lang AND x.phrase = array_to_string(p.w[1:k], ' ')
    JOIN counts AS y ON y.lang = p.lang AND y.phrase = array_to_string(p.w[k + 1:], ' ')
    WHERE k < p.size
), weakest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM phrases WHERE size = 3
), around AS (
    SELECT lang, phrase, max(a) AS around FROM inner_phrases GROUP BY ALL
), free AS (
    SELECT s.* FROM weakest AS s LEFT JOIN around AS o ON o.lang = s.lang AND o.phrase = s.phrase
    WHERE o.around IS NULL OR 100 * o.around < 50 * s.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM free JOIN totals USING (lang)
QUALIFY rank <= 2000
